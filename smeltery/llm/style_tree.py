"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The layout trees of a host's pages are merged by node path. A node's importance is how much it
varies across pages, measured by the entropy of both its *presentation* (which children it has) and
its *content*. Low-importance branches form the site's template and are pruned from every page.

Entropy cannot detect boilerplate that differs on every page, such as reader comments, and gives no
signal for a single-page site. The markup is therefore used as a prior: nodes marked as navigation,
adverts or comments have no importance, and nodes in an article are biased toward being kept.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    shiftrightunsigned,
    when,
    xxhash64,
)

from smeltery.llm.markup import Node, Page, get_child_labels
from smeltery.llm.tasks import (
    BatchFunction,
    Columns,
    rows_to_columns,
    iter_groups,
    map_groups,
    map_texts,
    sanitize_text,
)
from smeltery.operators.joins import lookup
from smeltery.operators.rows import union_by_name
from smeltery.scratch import materialize, materialize_with_metrics, short_lived_tables

MIN_IMPORTANCE = 0.4
# Each additional style of a node shifts weight from its children's importance to its own.
ATTENUATION = 0.9
# The page counts of nodes classified together differ by less than this factor, which bounds a group
# to this many average-sized pages. It affects only partitioning; no node is ever skipped.
TIER_RATIO = 200
# Pseudo-count of pages on which a node is assumed important, keyed by whether it is in an article.
SMOOTHING_PAGES = {False: 0.5, True: 6.0}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/:?#]*)"
_NODE_COLUMNS = ["site", "node", "parent", "depth"]


def detect_site_templates(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    tier_ratio: float = TIER_RATIO,
) -> DataFrame:
    """Return each noisy `node` per `site`, and whether its `whole_branch` or just its text is noise.

    Every node shared by at least two distinct `pages` is classified. Trees are merged by
    aggregation and classified by subtree, so no task ever holds all the pages or the full tree of a
    large site.
    """
    partial_stats_df = _map_site_pages(
        pages,
        _collect_node_stats,
        "site long, node long, parent long, depth int, in_article boolean, is_style boolean, "
        "value long, pages long, chars long, first_page long, last_page long",
    )
    page_range_aggs = F.min("first_page").alias("first_page"), F.max("last_page").alias(
        "last_page"
    )
    value_stats_df = partial_stats_df.groupBy(*_NODE_COLUMNS, "is_style", "value").agg(
        F.max("in_article").alias("in_article"),
        F.sum("pages").alias("pages"),
        F.sum("chars").alias("chars"),
        *page_range_aggs,
    )
    style_flag = col("is_style").cast("long")
    text_flag = (~col("is_style")).cast("long")
    nodes_df = value_stats_df.groupBy(*_NODE_COLUMNS).agg(
        F.max("in_article").alias("in_article"),
        F.sum(style_flag).alias("styles"),
        F.sum(style_flag * col("pages")).alias("pages"),
        F.sum(style_flag * col("chars")).alias("branch_chars"),
        F.sum(style_flag * col("pages") * log("pages")).alias("style_spread"),
        F.sum(text_flag * col("chars")).alias("own_chars"),
        F.sum(text_flag * col("chars") * log("pages")).alias("text_spread"),
        *page_range_aggs,
    )
    with short_lived_tables() as persist_result:
        nodes_df, metrics = materialize_with_metrics(
            _find_shared_nodes(
                materialize(nodes_df.filter("pages > 1")), min_importance, tier_ratio
            ),
            tiers=collect_set("tier"),
        )
        classified_df = _classify_nodes_by_tier(nodes_df, metrics["tiers"] or [0])
        return persist_result(
            classified_df.filter("is_noisy").select("site", "node", "whole_branch")
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, trust_markup: bool = True
) -> DataFrame:
    """Return each page's `page_id`, `url` and the main `text` extracted from its full `html`.

    Character references are decoded, and blocks are joined in page order with single spaces.
    `templates` are learned from `pages` by default. If `trust_markup` is false, only the templates
    determine what is removed.

    A null or empty page yields an empty text. A page whose `url` is null or has no host belongs to
    no site and is classified by its markup alone. Duplicate pages do not cause their text to be
    treated as a template. `page_id` is passed through, so it may be null or non-unique. Other
    columns are ignored.
    """
    templates = detect_site_templates(pages) if templates is None else templates
    nodes_df = _map_site_pages(
        pages, _list_nodes, "site long, page long, nodes array<long>"
    )
    nodes_df = nodes_df.select("site", "page", explode("nodes").alias("node"))
    whole_branch = col("whole_branch")
    node = col("node")
    noise_df = (
        lookup(nodes_df, templates, ["site", "node"], "inner")
        .groupBy("site", "page")
        .agg(
            collect_set(when(whole_branch, node)).alias("noisy_branches"),
            collect_set(when(~whole_branch, node)).alias("noisy_texts"),
        )
    )
    return map_texts(
        lookup(_with_site_and_page_hashes(pages), noise_df, ["site", "page"]),
        partial(_extract_text_batch, trust_markup=trust_markup),
        "page_id long, url string, text string",
        column="html",
    )


def _with_site_and_page_hashes(pages: DataFrame) -> DataFrame:
    """Add `site` (a hash of the host) and `page` (a hash of the HTML) to `pages`."""
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    site = when(host != "", shiftrightunsigned(xxhash64(host), 1))
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        site.alias("site"),
        sanitize_text("html"),
    ).withColumn("page", xxhash64("html"))


def _map_site_pages(pages: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    site_pages_df = (
        _with_site_and_page_hashes(pages)
        .filter(isnotnull("site"))
        .select("site", "page", "html")
    )
    return map_texts(site_pages_df, func, schema, column="html", slice_bytes=1 << 22)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _hash_node_paths(page: Page, site: int) -> dict[Node, int]:
    node_ids = {page.nodes[0]: site}
    for node in page.nodes:
        for child, label in zip(node.children, get_child_labels(node)):
            node_ids[child] = _hash(label, node_ids[node])
    return node_ids


def _sum_subtrees(page: Page, node_values: dict[Node, int]) -> dict[Node, int]:
    sums = dict.fromkeys(page.nodes, 0) | node_values
    for node in reversed(page.nodes[1:]):
        sums[node.parent] += sums[node]
    return sums


def _select_subtrees(page: Page, predicate: Callable[[Node], bool]) -> set[Node]:
    """Return the nodes that match `predicate` and all their descendants."""
    selected = set()
    for node in page.nodes:
        if node.parent in selected or predicate(node):
            selected.add(node)
    return selected


def _count_direct_chars(page: Page) -> dict[Node, int]:
    return {node: sum(map(len, node.texts)) for node in page.nodes}


def _list_nodes(batch: pa.RecordBatch) -> Columns:
    pages = zip(batch["site"].to_pylist(), batch["html"].to_pylist())
    node_ids = [
        list(_hash_node_paths(Page(html), site).values()) for site, html in pages
    ]
    return batch["site"], batch["page"], node_ids


def _collect_node_stats(batch: pa.RecordBatch) -> Columns:
    """Count pages and characters for each distinct style and text of each node.

    Style rows also carry their minimum and maximum page hash, which are equal if all the pages are
    exact duplicates.
    """
    stats = defaultdict(lambda: [0, 0])
    page_hashes_by_style = defaultdict(list)
    for site, page_hash, html in zip(
        *batch.select(["site", "page", "html"]).to_pydict().values()
    ):
        page = Page(html)
        node_ids = _hash_node_paths(page, site)
        subtree_chars = _sum_subtrees(page, _count_direct_chars(page))
        node_keys = {None: (site, None, None, -1, False)}
        for node in page.nodes:
            _, parent_id, _, parent_depth, in_article = node_keys[node.parent]
            node_key = (
                site,
                node_ids[node],
                parent_id,
                parent_depth + 1,
                in_article or node.kind.is_article,
            )
            node_keys[node] = node_key
            chars_by_value = {(False, _hash(text)): len(text) for text in node.texts}
            style_key = True, _hash(
                " ".join(child.kind.signature for child in node.children)
            )
            chars_by_value[style_key] = subtree_chars[node]
            page_hashes_by_style[node_key + style_key].append(page_hash)
            for value_key, num_chars in chars_by_value.items():
                counts = stats[node_key + value_key]
                counts[0] += 1
                counts[1] += num_chars
    hash_ranges = {
        key: (min(hashes), max(hashes)) for key, hashes in page_hashes_by_style.items()
    }
    rows = [
        (*key, *counts, *hash_ranges.get(key, (None, None)))
        for key, counts in stats.items()
    ]
    return rows_to_columns(rows, 11)


def _find_shared_nodes(
    nodes_df: DataFrame, min_importance: float, tier_ratio: float
) -> DataFrame:
    """Return nodes shared by distinct pages, with their site's threshold (`bar`) and their `tier`.

    The root is in tier 0, and rarer nodes are in higher tiers. A node never occurs on more pages
    than its parent, so its tier is never lower than its parent's.
    """
    # Lower the threshold for sites made up mostly of near-duplicates, where everything repeats.
    repeated_chars = F.sum(col("text_spread") / log("pages"))
    unique_ratio = 1 - repeated_chars / greatest(F.max("branch_chars"), lit(1))
    site_stats_df = nodes_df.groupBy("site").agg(
        least(lit(min_importance), unique_ratio * 0.8).alias("bar"),
        F.max("pages").alias("site_pages"),
    )
    tier = floor(log(col("site_pages") / col("pages")) / math.log(tier_ratio))
    return lookup(
        nodes_df.filter("first_page != last_page"), site_stats_df, "site"
    ).withColumn("tier", tier)


def _classify_nodes_by_tier(nodes_df: DataFrame, tiers: list[int]) -> DataFrame:
    """Classify nodes from the rarest tier first, propagating aggregates up to their parents.

    The number of tiers stays small regardless of how deeply pages are nested.
    """
    classified_dfs = []
    for tier in sorted(tiers, reverse=True):
        tier_df = nodes_df.filter(col("tier") == tier)
        tier_df = (
            _with_subtree_roots(tier_df)
            if tier
            else tier_df.withColumn("part", col("site"))
        )
        if classified_dfs:
            roots_df = union_by_name(classified_dfs).filter("node = part")
            child_stats_df = roots_df.groupBy("site", col("parent").alias("node")).agg(
                F.sum("dull_chars").alias("dull_below"),
                F.max("is_important").alias("important_below"),
            )
            tier_df = lookup(tier_df, child_stats_df, ["site", "node"])
        tier_result_df = map_groups(
            tier_df,
            "part",
            _classify_subtrees,
            "site long, part long, node long, parent long, dull_chars double, "
            "is_important boolean, is_noisy boolean, whole_branch boolean",
        )
        classified_dfs.append(materialize(tier_result_df))
    return union_by_name(classified_dfs)


def _with_subtree_roots(nodes_df: DataFrame) -> DataFrame:
    """Add `part`, the root of each node's subtree within `nodes_df`.

    Uses pointer jumping: each iteration doubles the distance covered toward the root.
    """
    parents_df = nodes_df.select(
        "site", col("node").alias("parent"), col("node").alias("part")
    )
    pointers_df = lookup(nodes_df, parents_df, ["site", "parent"])
    pointers_df = pointers_df.select(
        "site", "node", coalesce("part", "node").alias("part")
    )
    while True:
        next_hop_df = pointers_df.select(
            "site", col("node").alias("part"), col("part").alias("higher")
        )
        joined_df, metrics = materialize_with_metrics(
            lookup(pointers_df, next_hop_df, ["site", "part"]),
            moved=count_if(col("higher") != col("part")),
        )
        pointers_df = joined_df.select("site", "node", col("higher").alias("part"))
        if not metrics["moved"]:
            return lookup(nodes_df, pointers_df, ["site", "node"])


def _classify_subtrees(batch: pa.RecordBatch) -> Columns:
    subtrees = (group.to_pylist() for group in iter_groups(batch, "part"))
    return rows_to_columns(
        [row for subtree in subtrees for row in _classify_noise_nodes(subtree)], 8
    )


def _classify_noise_nodes(subtree: list[dict]) -> Iterator[tuple]:
    """Classify nodes bottom-up, yielding whether each node's branch or its own text is noise."""
    subtree.sort(key=lambda node: (-node["depth"], node["node"]))
    child_noise_chars = defaultdict(
        float, {node["node"]: node.get("dull_below") or 0 for node in subtree}
    )
    has_important_child = {
        node["node"] for node in subtree if node.get("important_below")
    }
    for node in subtree:
        node_id = node["node"]
        branch_chars = max(node["branch_chars"], 1)
        threshold = node["bar"]
        presentation_score = _compute_importance(
            node, node["style_spread"] / node["pages"]
        )
        content_score = _compute_importance(
            node, node["text_spread"] / max(node["own_chars"], 1)
        )
        # Characters in children that occur on only one page count as fully important.
        subtree_score = (
            1
            - (child_noise_chars[node_id] + (1 - content_score) * node["own_chars"])
            / branch_chars
        )
        weight = ATTENUATION ** node["styles"]
        composite_score = (1 - weight) * presentation_score + weight * subtree_score
        noise_chars = (1 - composite_score) * node["branch_chars"]
        child_noise_chars[node["parent"]] += noise_chars
        has_text = node["branch_chars"] > 0
        has_important_text = node["own_chars"] and content_score >= threshold
        whole_branch = (
            composite_score < threshold
            and not has_important_text
            and node_id not in has_important_child
        )
        if is_important := has_text and not whole_branch:
            has_important_child.add(node["parent"])
        is_noisy = has_text and (whole_branch or content_score < threshold)
        yield node["site"], node["part"], node_id, node[
            "parent"
        ], noise_chars, is_important, is_noisy, whole_branch


def _compute_importance(node: dict, mean_log_pages: float) -> float:
    """Return the smoothed entropy of the values at `node`, using its page count as the log base.

    The score is 1 if every page has a different value, and approaches 0 if many pages all have the
    same one.
    """
    entropy = 1 - mean_log_pages / math.log(node["pages"])
    pseudo_count = SMOOTHING_PAGES[node["in_article"]]
    return (node["pages"] * entropy + pseudo_count) / (node["pages"] + pseudo_count)


def _extract_text_batch(batch: pa.RecordBatch, trust_markup: bool) -> Columns:
    rows = batch.select(["site", "html", "noisy_branches", "noisy_texts"]).to_pylist()
    return (
        batch["page_id"],
        batch["url"],
        [_extract_page_text(row, trust_markup) for row in rows],
    )


def _extract_page_text(row: dict, trust_markup: bool) -> str:
    page = Page(row["html"])
    node_ids = _hash_node_paths(page, row["site"] or 0)
    noisy_branches, noisy_texts = (
        {node for node in page.nodes if node_ids[node] in noisy_ids}
        for noisy_ids in (
            set(row["noisy_branches"] or ()),
            set(row["noisy_texts"] or ()),
        )
    )
    if trust_markup:
        (boilerplate, headers), protected = _find_boilerplate_nodes(
            page
        ), _find_protected_article_nodes(page)
        noisy_branches = noisy_branches - protected | boilerplate
        noisy_texts = noisy_texts - protected | headers
    content_nodes = (
        set(page.nodes)
        - _select_subtrees(page, noisy_branches.__contains__)
        - noisy_texts
    )
    return page.text_of(
        _select_article_nodes(page, content_nodes) if trust_markup else content_nodes
    )


def _find_protected_article_nodes(page: Page) -> set[Node]:
    """Return a marked article's title, the title's ancestors and the article's paragraphs.

    These nodes are kept no matter how often they repeat across pages.
    """
    article_nodes = _select_subtrees(page, lambda node: node.kind.is_article)
    title_counts = _sum_subtrees(
        page, {node: 1 for node in article_nodes if node.tag == "h1"}
    )
    paragraphs = {
        node
        for node in article_nodes
        if node.kind.signature == "p" and title_counts[node.parent]
    }
    return paragraphs.union(filter(title_counts.get, page.nodes))


def _find_boilerplate_nodes(page: Page) -> tuple[set[Node], set[Node]]:
    """Return the branches marked as boilerplate, and the article headers to reduce to their title.

    Boilerplate markup is ignored on the article itself and on wrappers around the whole page.
    """
    direct_non_link_chars = {
        node: chars - node.link_chars
        for node, chars in _count_direct_chars(page).items()
    }
    direct_markers = {
        node: node.kind.is_furniture + node.kind.is_article for node in page.nodes
    }
    non_link_chars = _sum_subtrees(page, direct_non_link_chars)
    marker_counts = _sum_subtrees(page, direct_markers)
    title_counts = _sum_subtrees(
        page, {node: 1 for node in page.nodes if node.tag in ("h1", "main")}
    )
    article_nodes = _select_subtrees(page, lambda node: node.kind.is_article)
    candidate_nodes = _select_subtrees(page, lambda node: node.kind.is_furniture)
    total_non_link_chars = non_link_chars[page.nodes[0]]
    is_all_boilerplate = (
        sum(map(direct_non_link_chars.get, candidate_nodes)) == total_non_link_chars
    )

    boilerplate, headers = set(), set()
    for node in page.nodes:
        if node.tag == "h1" or not (node.kind.is_furniture or node.parent in headers):
            continue
        has_most_text = (
            node.tag != "header" and 2 * non_link_chars[node] > total_non_link_chars
        )
        if not title_counts[node]:
            is_wrapper = marker_counts[node] > 1 and node.tag in ("div", "form")
            if not (has_most_text and is_all_boilerplate and is_wrapper):
                boilerplate.add(node)
        elif not (has_most_text or node.kind.is_article):
            (headers if node in article_nodes else boilerplate).add(node)
    return boilerplate, headers


def _select_article_nodes(page: Page, content_nodes: set[Node]) -> set[Node]:
    """Filter `content_nodes` to the marked article or, if there is none, drop link-heavy nodes.

    Article markup is trusted only if it contains the title or more than a third of the text, since
    teasers are marked as articles too.
    """
    char_counts = _count_direct_chars(page)
    article_nodes = _select_subtrees(
        page, lambda node: node.kind.is_article and node.tag != "main"
    )
    for candidates in (
        article_nodes & content_nodes,
        _select_subtrees(page, lambda node: node.kind.is_article) & content_nodes,
    ):
        has_title = any(node.tag == "h1" for node in candidates)
        if has_title or 3 * sum(map(char_counts.get, candidates)) > sum(
            map(char_counts.get, content_nodes)
        ):
            return candidates
    return {
        node
        for node in content_nodes
        if node.tag == "h1" or node.link_chars < 0.7 * char_counts[node]
    }
