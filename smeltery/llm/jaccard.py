"""Exact Jaccard near-duplicate clustering using a token-group matrix (Li et al., 2021).

Tokens are word shingles. A document's overlap with the union of a group's tokens is an upper bound
on its overlap with any member, so a single count can prune the whole group.

1. Treat the rest of the corpus as one group. This bound alone prunes most documents.
2. Deduplicate the remaining shingle sets and group similar ones by MinHash, splitting oversized
   groups. Each group stores its token union and clusters its own members.
3. The unions form the matrix. Each document probes it with only its rarest tokens, at least one of
   which every similar document must contain (prefix filtering). Its overlap with each candidate
   group's union is counted, and only groups that reach the threshold are verified member by member.
4. Run that search twice: first against one group per token, which connects most of a large
   cluster, then against all groups with members of a different cluster. This avoids a cost that is
   quadratic in the cluster size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from smeltery.llm.arrays import to_list_array, flatten_lists
from smeltery.llm.shingles import (
    hash_shingle_sets,
    count_shared_shingles,
    compute_shingle_sets,
)
from smeltery.llm.steps import stepwise
from smeltery.llm.tasks import (
    Columns,
    rows_to_columns,
    iter_groups,
    select_id_and_text,
    map_batches,
    map_groups,
    map_texts,
)
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup
from smeltery.scratch import materialize, materialize_with_metrics, observe

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
# Target number of tokens per group. A single longer document can exceed it.
GROUP_TOKENS = 1 << 16

# Each member counts as at least this many tokens, which also bounds the members per group.
_TOKENS_PER_MEMBER = 256
_QUERY_BATCH_SIZE = 128


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return `n_shingles` and `component_id`, the smallest id in its cluster, for each `doc_id`.

    Two documents match if the Jaccard similarity of their shingle sets (see `compute_shingle_sets`)
    is at least `min_percent` percent, inclusive. Clusters are the connected components of these
    matches, and there are no false negatives. `group_tokens` bounds the work per task and does not
    affect the result.

    Null and blank texts have no shingles and match nothing. Long texts are not truncated. Rows with
    the same id are treated as one document, which can match on any of its texts and reports the
    size of its largest set. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = select_id_and_text(docs).filter(isnotnull("doc_id"))
    with stepwise(docs.sparkSession) as checkpoint:
        raw_sketches = map_texts(
            texts,
            partial(_sketch_documents, width=shingle_words),
            "doc_id long, digest binary, min_hash long, size long",
        )
        sketches, observation = observe(raw_sketches, tokens=zeroifnull(F.sum("size")))
        sketches = checkpoint(sketches)
        shared_counts = count_shared_shingles(
            texts, shingle_words, observation.get["tokens"]
        )
        is_candidate = (col("size") > 0) & (
            100 * col("shared") >= min_percent * col("size")
        )
        candidates = materialize(
            lookup(sketches, shared_counts, "doc_id", "left_semi", is_candidate)
        )

        unique_sets = candidates.groupBy("digest", "min_hash", "size").agg(
            F.min("doc_id").alias("id")
        )
        members = lookup(
            texts, _assign_groups(unique_sets, group_tokens), "doc_id", "inner"
        )
        groups = materialize(_build_groups(members, shingle_words, min_percent))
        duplicate_edges = lookup(
            candidates, unique_sets.select("digest", "id"), "digest"
        ).select("doc_id", "id")
        group_edges = groups.select(inline(arrays_zip("ids", "roots")))
        components = checkpoint(
            _join_across_groups(groups, duplicate_edges.union(group_edges), min_percent)
        )
    sizes = sketches.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    return sizes.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Keep one row, with the smallest id, for each cluster found by `cluster_near_duplicates`.

    Rows with a null id belong to no cluster and are all kept.
    """
    clusters = cluster_near_duplicates(docs, **kwargs)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    rows = docs.select(col("doc_id").cast("long"), "text", struct("*").alias("doc"))
    unique_docs = rows.groupBy("doc_id").agg(
        min_by("doc", xxhash64("text")).alias("doc")
    )
    canonical_docs = unique_docs.join(canonical_ids, "doc_id", "left_semi").select(
        "doc.*"
    )
    return canonical_docs.union(docs.filter(isnull("doc_id")))


def _sketch_documents(batch: pa.RecordBatch, width: int) -> Columns:
    tokens, offsets = compute_shingle_sets(batch["text"], width)
    min_hashes = np.append(tokens, 0)[offsets[:-1]]
    return (
        batch["doc_id"],
        hash_shingle_sets(tokens, offsets),
        min_hashes,
        np.diff(offsets),
    )


def _assign_groups(unique_sets: DataFrame, group_tokens: int) -> DataFrame:
    total_tokens = F.sum(greatest("size", lit(_TOKENS_PER_MEMBER)))
    splits = unique_sets.groupBy("min_hash").agg(
        ceil(total_tokens / group_tokens).alias("splits")
    )
    group_key = xxhash64("min_hash", pmod(xxhash64("digest"), "splits"))
    with_splits = lookup(unique_sets, splits.filter("splits > 1"), "min_hash")
    return with_splits.select(
        col("id").alias("doc_id"), "digest", group_key.alias("group")
    )


def _build_groups(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per group with its token `union` and per-member arrays.

    For each member, `ids` holds its id, `roots` the root of its cluster within the group, and
    `places` the indices of its tokens in the union.
    """
    return map_groups(
        members,
        "group",
        partial(_build_group_rows, width=width, percent=percent),
        "group long, union array<long>, ids array<long>, roots array<long>, "
        "places array<array<int>>",
    )


def _build_group_rows(batch: pa.RecordBatch, width: int, percent: int) -> Columns:
    shingle_sets = compute_shingle_sets(batch["text"], width)
    # The same id can have other texts, which belong to other groups.
    digest_matches = pc.equal(
        batch["digest"], pa.array(hash_shingle_sets(*shingle_sets))
    )
    members = batch.append_column("tokens", to_list_array(*shingle_sets)).filter(
        digest_matches
    )
    rows = []
    for group in iter_groups(members, "group"):
        (tokens, offsets), ids = (
            flatten_lists(group["tokens"]),
            group["doc_id"].to_numpy(),
        )
        union, token_indices = np.unique(tokens, return_inverse=True)
        roots = ids[_cluster_group_members(token_indices, offsets, percent)]
        member_indices = np.split(token_indices.astype(np.int32), offsets[1:-1])
        rows.append((group["group"][0].as_py(), union, ids, roots, member_indices))
    return rows_to_columns(rows, 5)


def _cluster_group_members(
    token_indices: np.ndarray, offsets: np.ndarray, percent: int
) -> np.ndarray:
    """Return, for each member, the lowest member index in its connected component in the group."""
    roots = np.full(len(offsets) - 1, -1)
    for root in range(len(roots)):
        if roots[root] >= 0:
            continue
        roots[root], stack = root, [root]
        while stack and (unvisited := roots < 0).any():
            member = stack.pop()
            query = token_indices[offsets[member] : offsets[member + 1]]
            matches = np.flatnonzero(
                unvisited
                & _match_members(query, len(query), token_indices, offsets, percent)
            )
            roots[matches] = root
            stack.extend(matches)
    return roots


def _match_members(
    query_indices: np.ndarray,
    query_size: int,
    token_indices: np.ndarray,
    offsets: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a mask of the members that meet the Jaccard threshold against a query set.

    The query has `query_size` tokens in total; `query_indices` locates those in the group's union.
    """
    in_query = np.zeros(len(token_indices), bool)
    in_query[query_indices] = True
    overlap = np.add.reduceat(in_query[token_indices], offsets[:-1], dtype=np.int64)
    return 100 * overlap >= percent * (query_size + np.diff(offsets) - overlap)


def _join_across_groups(groups: DataFrame, edges: DataFrame, percent: int) -> DataFrame:
    """Return the connected components of `edges` plus all matches between different groups."""
    groups = materialize(_filter_candidate_groups(groups.drop("ids"), percent))
    queries = materialize(_build_cross_group_queries(groups, percent))
    # Prefix filter: sets with k tokens in common must share one outside the last k - 1 of each.
    # The larger set probes the index. The smaller set is indexed (`listed`), with a shorter prefix
    # because a greater fraction of it must overlap.
    prefix_base = size("shared") + 1
    probes = queries.select(
        "query",
        "group",
        "root",
        (prefix_base - _ceil_div(2 * percent * col("size"), 100 + percent)).alias(
            "listed"
        ),
        posexplode(
            F.slice("shared", 1, prefix_base - _ceil_div(percent * col("size"), 100))
        ),
    ).select(
        "query", "group", "root", expr("pos < listed AS listed"), expr("col AS token")
    )

    first_groups = (
        probes.filter("listed").groupBy("token").agg(F.min("group").alias("other"))
    )
    candidates = lookup(probes, first_groups, "token", "inner")
    components = connected_components(
        edges.union(_open(candidates, queries, groups, percent))
    )

    clusters = components.select(col("node").alias("root"), col("root").alias("class"))
    probes = lookup(probes, clusters, "root").withColumn(
        "class", coalesce("class", "root")
    )
    token_index = probes.filter("listed").selectExpr(
        "token", "class AS rival", "group AS other"
    )
    token_clusters = token_index.select("token", "rival").distinct()
    cross_cluster_probes = lookup(
        probes, token_clusters, "token", "inner", col("class") != col("rival")
    )
    candidates = lookup(
        cross_cluster_probes, token_index.distinct(), ["token", "rival"], "inner"
    )
    new_edges, metrics = materialize_with_metrics(
        _open(candidates, queries, groups, percent)
    )
    return (
        connected_components(components.union(new_edges))
        if metrics["rows"]
        else components
    )


def _filter_candidate_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Keep groups that share enough tokens to match, adding those as `shared`, rarest first."""
    matrix = groups.select("group", explode("union").alias("token"))
    token_counts = matrix.groupBy("token").count().filter("count > 1")
    tokens_by_rarity = sort_array(collect_list(struct("count", "token")))["token"]
    per_group = lookup(matrix, token_counts, "token", "inner").groupBy("group")
    min_member_size = array_min(
        transform("places", lambda indices: size(indices).cast("long"))
    )
    with_shared = groups.join(per_group.agg(tokens_by_rarity.alias("shared")), "group")
    return with_shared.filter(
        size("shared") >= _ceil_div(percent * min_member_size, 100)
    )


def _build_cross_group_queries(groups: DataFrame, percent: int) -> DataFrame:
    """Return the members with enough `tokens` in other groups, listing those tokens as `shared`."""
    has_min_overlap = size("shared") >= _ceil_div(percent * col("size"), 100)
    return (
        groups.select("group", "union", "shared", inline(arrays_zip("roots", "places")))
        .withColumn("size", size("places").cast("long"))
        .filter(has_min_overlap)
        .withColumn("tokens", transform("places", lambda index: col("union")[index]))
        .withColumn("shared", array_intersect("shared", "tokens"))
        .withColumn("query", monotonically_increasing_id())
        .filter(has_min_overlap)
        .select(
            "query", "group", col("roots").alias("root"), "size", "tokens", "shared"
        )
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return ceil(dividend / divisor).cast("int")


def _open(
    candidates: DataFrame, queries: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Verify each `query` against its `other` group and return edges between matching roots."""
    pairs = candidates.filter("group != other").select(
        "query", col("other").alias("group")
    )
    query_batches = (
        lookup(
            pairs.distinct(),
            queries.select("query", "root", "tokens"),
            "query",
            "inner",
        )
        .groupBy("group", floor(col("query") / _QUERY_BATCH_SIZE))
        .agg(collect_list(struct("root", "tokens")).alias("visitors"))
    )
    joined = lookup(query_batches.select("group", "visitors"), groups, "group", "inner")
    return map_batches(
        joined, partial(_verify_candidates, percent=percent), "one long, other long"
    )


def _verify_candidates(batch: pa.RecordBatch, percent: int) -> Columns:
    edges = set()
    for row in range(len(batch)):
        union, roots = (
            batch[name][row].values.to_numpy() for name in ("union", "roots")
        )
        token_indices, offsets = flatten_lists(batch["places"][row].values)
        for query in batch["visitors"][row].values:
            tokens = query["tokens"].values.to_numpy()
            query_indices = np.searchsorted(union[:-1], tokens)
            query_indices = query_indices[union[query_indices] == tokens]
            if 100 * len(query_indices) >= percent * len(tokens):
                matched_roots = roots[
                    _match_members(
                        query_indices, len(tokens), token_indices, offsets, percent
                    )
                ]
                edges.update(
                    (query["root"].as_py(), root)
                    for root in set(matched_roots.tolist())
                )
    return rows_to_columns(sorted(edges), 2)
