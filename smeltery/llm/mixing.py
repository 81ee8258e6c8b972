"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The total block budget is allocated to sources by their target size, then to each source's shards
by shard size. Shards are roughly equal in size regardless of source size, and each has an integer
quota, so it can select its blocks independently of the others.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.operators.joins import lookup
from smeltery.operators.ordering import number_rows
from smeltery.scratch import materialize, short_lived_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_WORDS = 2_000_000

Weights = Column | Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def cycle_weights(*weights: float) -> Weights:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, "place", [col("source").asc_nulls_last()])
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns, lit(list(weights))[weight_idx].alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Compute how much of each document in `docs` (`doc_id`, `source`, `text`) to sample.

    The budget, `volume` times the total word count, is split across sources by `weights`: either
    an expression over `source` or a function that adds a `weight` column to a DataFrame of sources.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to
    the other sources by weight.

    Returns one row per document: its `carry` columns as the struct `doc`, its `size` in words,
    `source_size`, the source's `target`, the number of full `copies`, an additional excerpt
    (`excerpt_start`, `excerpt_words`), and the total words `taken`. At most two documents per shard
    are excerpted. The plan is deterministic for a given input and `seed`, regardless of
    partitioning.

    A null source is treated as a regular source. Sources with a null or negative weight are not
    sampled. Null or blank text has size 0 and is never sampled. Duplicate rows, duplicate ids and
    null ids count as separate documents. Tied quotients go to the first source or shard.
    """
    sized_docs = docs.select(
        struct(*carry).alias("doc"),
        col("source").cast("string"),
        word_count("text").alias("size"),
        xxhash64("doc_id", "text", lit(seed)).alias("draw"),
    )
    with short_lived_tables() as persist:
        doc_sizes = materialize(sized_docs.drop("doc"))
        # Count one extra word per row so that many empty documents cannot skew a shard.
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            ceil(F.sum(col("size") + 1) / shard_words).alias("shards"),
        )
        is_column = isinstance(weights, Column)
        weighted = (
            totals.withColumn("weight", weights) if is_column else weights(totals)
        )
        sources = persist(
            _allocate_source_quotas(
                _add_source_targets(weighted, volume, max_epochs), block_words
            )
        )
        quotas = persist(_allocate_shard_quotas(_assign_shards(doc_sizes, sources)))
    sharded_docs = lookup(
        _assign_shards(sized_docs, sources),
        quotas,
        ["source", "shard"],
        nulls_match=True,
    )
    return _select_blocks(sharded_docs, max_epochs, seed, block_words)


def build_mixed_documents(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result into one row per copy and excerpt. The plan must carry `text`."""
    words = regexp_extract_all("doc.text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0)
    start = (col("excerpt_start") + 1).cast("int")
    length = col("excerpt_words").cast("int")
    full_copy_flags = concat(
        array_repeat(lit(True), col("copies").cast("int")),
        array_repeat(lit(False), (length > 0).cast("int")),
    )
    excerpt = array_join(F.slice(words, start, length), "")
    text = when(col("whole"), col("doc.text")).otherwise(excerpt)
    exploded = plan.withColumn("whole", explode(full_copy_flags))
    return exploded.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def apportion_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add a `seats` column that splits each group's `house_seats` among its parties by `votes`.

    Seats go to the highest of the quotients votes / 1, votes / 3, votes / 5 and so on. The rounding
    error is at most half a seat per party, which gives lower and upper bounds on each allocation.
    Only the quotients between those bounds, about one per party, need to be ranked.
    """
    window = Window.partitionBy(*group_cols)
    vote_share = zeroifnull(try_divide("votes", F.sum("votes").over(window)))
    margin = count("*").over(window) / 2 + 1
    bounded = parties.withColumns(
        {
            "sure": floor(
                vote_share * greatest(col("house_seats") - margin, lit(0)) + 0.5
            ),
            "most": floor(vote_share * (col("house_seats") + margin) + 0.5),
        }
    )
    candidates = bounded.withColumn(
        "open", col("house_seats") - F.sum("sure").over(window)
    )
    candidates = candidates.withColumn("held", explode(sequence("sure", "most")))
    quotient = col("votes") / (2 * col("held") + 1)
    rank = row_number().over(
        window.orderBy(quotient.desc(), asc_nulls_last(party_col), "held")
    )
    ranked = candidates.withColumn("won", rank <= col("open"))
    return ranked.groupBy(*parties.columns).agg(
        (F.min("sure") + count_if("won")).alias("seats")
    )


def _add_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` by water-filling. The global windows see one row per source.

    Sources reach their cap in order of capacity per unit weight. Whichever sources are assumed to
    be capped, the remaining words per unit of remaining weight never exceed the true fill level,
    so the true level is the maximum of these candidates.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    fill_window = global_window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    capped_words = zeroifnull(
        F.sum(capacity).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(global_window) - zeroifnull(
        F.sum(weight).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * float(volume) - capped_words
    )
    levels = sources.withColumn(
        "level", when(weight > 0, try_divide(remaining_words, remaining_weight))
    )
    target = least(capacity, weight * zeroifnull(F.max("level").over(global_window)))
    return levels.select("source", "source_size", "shards", target.alias("target"))


def _allocate_source_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_words
    ).cast("long")
    parties = sources.withColumns({"votes": col("target"), "house_seats": total_blocks})
    allocated = apportion_sainte_lague(parties, [], "source")
    return allocated.select(*sources.columns, col("seats").alias("blocks"))


def _assign_shards(docs: DataFrame, sources: DataFrame) -> DataFrame:
    joined = lookup(docs, sources, "source", nulls_match=True)
    return joined.withColumn("shard", pmod("draw", "shards"))


def _allocate_shard_quotas(doc_sizes: DataFrame) -> DataFrame:
    shards = doc_sizes.groupBy("source", "shard").agg(
        F.sum("size").alias("votes"), F.min("blocks").alias("house_seats")
    )
    return apportion_sainte_lague(shards, ["source"], "shard").select(
        "source", "shard", col("votes").alias("shard_size"), col("seats").alias("quota")
    )


def _select_blocks(
    docs: DataFrame, max_epochs: float, seed: int, block_words: int
) -> DataFrame:
    """Fill each shard's quota from its documents, concatenated in a seeded random order.

    The whole shard is repeated for as many full epochs as fit. The remainder is a contiguous range
    starting at a seeded random block. Sampling scattered blocks would add no randomness and would
    fragment the documents.
    """
    shard_size = nullif("shard_size", lit(0))
    size = col("size")
    quota_words = least(
        col("quota") * block_words, floor(col("shard_size") * max_epochs)
    )
    remainder = zeroifnull(quota_words % shard_size)
    full_epochs = zeroifnull(F.round((quota_words - remainder) / shard_size)).cast(
        "long"
    )
    num_starts = floor((col("shard_size") - remainder) / block_words) + 1
    sample_start = (
        pmod(xxhash64("source", "shard", lit(seed)), num_starts) * block_words
    )

    shard_window = Window.partitionBy("source", "shard").orderBy("draw", "size")
    doc_start = (
        F.sum("size").over(shard_window.rowsBetween(Window.unboundedPreceding, 0))
        - size
    )
    excerpt_start = greatest(sample_start - col("start"), lit(0))
    extra_words = greatest(
        least(sample_start + remainder - col("start"), size) - excerpt_start, lit(0)
    )
    is_partial = (extra_words > 0) & (extra_words < size)
    return docs.withColumn("start", doc_start).select(
        "doc",
        "size",
        "source_size",
        "target",
        when(size > 0, full_epochs + (extra_words == size).cast("long"))
        .otherwise(0)
        .alias("copies"),
        when(is_partial, excerpt_start).otherwise(0).alias("excerpt_start"),
        when(is_partial, extra_words).otherwise(0).alias("excerpt_words"),
        (full_epochs * size + extra_words).alias("taken"),
    )
