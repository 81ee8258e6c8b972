"""Skew-resistant equi-joins, for inputs where one key accounts for a large fraction of a side.

Nothing here forces a broadcast. Spark broadcasts a side when its measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and shuffles both sides beyond that.
"""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    equal_null,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.operators.sizing import (
    get_broadcast_threshold,
    can_broadcast,
    get_shuffle_partitions,
)
from smeltery.scratch import materialize, materialize_with_metrics

# Maximum number of rows of one key that a single task should join.
ROWS_PER_TASK = 1_000_000
# Hot keys are detected from a sample sized to contain about this many rows of each.
SAMPLES_PER_HOT_KEY = 1_000
# Target number of detail rows per key and salt, which limits the join fan-out within a task.
MATCHES_PER_SALT = 32
# Fraction of rows sampled to find the most frequently used keys of a large lookup table.
USAGE_SAMPLE_FRACTION = 0.1
# Broadcasting those keys costs a second scan, so this fraction of rows must avoid the shuffle.
MIN_BROADCAST_COVERAGE = 0.25


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df` on same-named columns, letting Spark split skewed keys of `df`.

    `where` is an additional join condition.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. It does not apply when
    `lookup_df` was just grouped by the key, or when the result is about to be. Adding the key's
    hash to the condition matches the same rows, but always gives the join its own shuffles.
    """
    key_aliases = {name: f"_other_{name}" for name in _as_list(on)}
    for name in key_aliases:
        if (
            df.schema[name].dataType.simpleString()
            != lookup_df.schema[name].dataType.simpleString()
        ):
            raise TypeError(f"join column {name} has different types on the two sides")
    equal = equal_null if nulls_match else operator.eq
    conditions = [equal(col(name), col(alias)) for name, alias in key_aliases.items()]
    conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a `lookup` for very large tables, salting hot keys rather than relying on Spark alone.

    Unless `lookup_df` is small enough to broadcast, a sample identifies the keys that would produce
    more than `rows_per_task` joined rows. Their rows are salted across all tasks, and their matches
    are replicated for each salt. Sampling affects only the partitioning, never the result.
    """
    key = _as_list(on)
    if can_broadcast(lookup_df):
        return lookup(df, lookup_df, key, how, where)
    hot_keys = _find_hot_keys(
        _sample_keys(df, key, rows_per_task), lookup_df, key, rows_per_task
    )
    return _lookup_with_salt(hot_keys, df, lookup_df, key, how, where)


def salted_lookups(
    df: DataFrame,
    lookup_dfs: Mapping[str, DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a left `salted_lookup` against each of `lookup_dfs`, which are keyed by join column.

    All join keys are sampled in one pass over `df`. If a table is too large to broadcast, its most
    frequently used subset is broadcast instead, and only rows with other keys are shuffled.
    Broadcast attributes are joined last to keep them out of the shuffles. `df` may be scanned
    several times.
    """
    added_columns = {
        on: lookup_df.drop(on).columns for on, lookup_df in lookup_dfs.items()
    }
    output_columns = [
        *df.columns,
        *(name for names in added_columns.values() for name in names),
    ]
    shuffle_joins = [
        on for on, lookup_df in lookup_dfs.items() if not can_broadcast(lookup_df)
    ]
    # A single attribute, such as a surrogate key, is no wider than its join key, so join it early.
    early_joins = [
        on
        for on in lookup_dfs
        if on not in shuffle_joins and len(added_columns[on]) <= 1
    ]
    sample = _sample_keys(df, shuffle_joins, rows_per_task, USAGE_SAMPLE_FRACTION)
    if shuffle_joins:
        sample = materialize(sample)
    broadcast_subsets = {
        on: _select_broadcast_subset(sample, lookup_dfs[on], on) for on in shuffle_joins
    }

    for on in early_joins:
        df = lookup(df, lookup_dfs[on], on)
    for on, subset_df in broadcast_subsets.items():
        lookup_df = lookup_dfs[on]
        hot_keys = _find_hot_keys(sample, lookup_df, [on], rows_per_task)
        if subset_df is None:
            df = _lookup_with_salt(hot_keys, df, lookup_df, [on])
        else:
            keys = subset_df.select(on)
            shuffled_df = _lookup_with_salt(
                anti_join(hot_keys, keys), anti_join(df, keys), lookup_df, [on]
            )
            df = union_by_name([shuffled_df, semi_join(df, keys)])
    for on, lookup_df in lookup_dfs.items():
        if broadcast_subsets.get(on) is not None:
            df = _fill_from_lookup(df, broadcast_subsets[on], on)
        elif on not in (*early_joins, *shuffle_joins):
            df = lookup(df, lookup_df, on)
    return df.select(*output_columns)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on all its columns. Nulls never match."""
    return lookup(df, keys.distinct(), keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys`, the complement of `semi_join`."""
    return lookup(df, keys.distinct(), keys.columns, "left_anti")


def flag_missing(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` that is true for the rows `anti_join` would return."""
    existing_keys = keys.distinct().withColumn(flag_col, lit(False))
    return lookup(df, existing_keys, keys.columns).fillna({flag_col: True})


def left_join_all(
    df: DataFrame,
    detail_dfs: Sequence[DataFrame],
    on: str,
    matches_per_share: int = MATCHES_PER_SALT,
) -> DataFrame:
    """Left-join each of `detail_dfs`, any of which may have many rows per key.

    Spark sizes tasks by their input, so a key that is frequent on several sides would have its
    whole cross product built in one task. Instead, the detail rows of such a key are salted into
    small buckets and each left row is replicated to every bucket. This keeps a task's output
    proportional to its input.
    """
    detail_keys = union_by_name(
        detail_df.select(on, lit(i).alias("_table"))
        for i, detail_df in enumerate(detail_dfs)
    )
    skewed_keys, metrics = materialize_with_metrics(
        detail_keys.groupBy(on, "_table")
        .agg(ceil(count(on) / matches_per_share).alias("_shares"))
        .filter(col("_shares") > 1),
        tables=collect_set("_table"),
    )
    for index, detail_df in enumerate(detail_dfs):
        if index in metrics["tables"]:
            salt_counts = skewed_keys.filter(col("_table") == index).drop("_table")
            df = _salted_left_join(df, detail_df, on, salt_counts)
        else:
            df = lookup(df, detail_df, on)
    return df


def _salted_left_join(
    df: DataFrame, detail_df: DataFrame, on: str, salt_counts: DataFrame
) -> DataFrame:
    num_salts = coalesce("_shares", lit(1))
    # Salt by row ID so that duplicate rows are distributed too; materialize to keep the IDs stable.
    numbered_df = detail_df.withColumn("_number", monotonically_increasing_id())
    salted_df = materialize(
        lookup(numbered_df, salt_counts, on)
        .withColumn("_share", pmod(xxhash64("_number"), num_salts))
        .drop("_shares")
    )
    replicated_df = lookup(df, salt_counts, on).withColumn(
        "_share", explode(sequence(lit(0), num_salts - 1))
    )
    # A fixed partition count stops Spark from coalescing these small, high fan-out partitions.
    repartitioned_df = replicated_df.repartition(
        get_shuffle_partitions(df), on, "_share", F.hash(on, "_share")
    )
    is_empty_bucket = col("_shares").isNotNull() & col("_number").isNull()
    return (
        lookup(repartitioned_df, salted_df, [on, "_share"])
        .filter(~is_empty_bucket)
        .drop("_share", "_shares", "_number")
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _sample_keys(
    df: DataFrame, columns: Sequence[str], rows_per_task: int, min_fraction: float = 0.0
) -> DataFrame:
    """Sample `columns` from `df`, adding each row's sampling weight as `_stands_for`."""
    fraction = min(1.0, max(min_fraction, SAMPLES_PER_HOT_KEY / rows_per_task))
    return (
        df.select(*columns)
        .sample(fraction, seed=0)
        .withColumn("_stands_for", lit(1 / fraction))
    )


def _select_broadcast_subset(
    sample: DataFrame, lookup_df: DataFrame, on: str
) -> DataFrame | None:
    """Return the lookup rows for the most frequent keys in `sample`, up to the broadcast threshold.

    Return None if those keys cover too few rows or the subset cannot be broadcast.
    """
    if get_broadcast_threshold(lookup_df) <= 0:
        return None
    row_text = concat_ws("", *(col(name).cast("string") for name in lookup_df.columns))
    row_bytes = 8 * (len(lookup_df.columns) + 1) + zeroifnull(
        avg(octet_length(row_text))
    )
    max_rows = get_broadcast_threshold(lookup_df) / lookup_df.agg(row_bytes).first()[0]
    frequencies = filter_not_null(sample, on).groupBy(on).agg(count("*").alias("_uses"))
    frequencies = materialize(frequencies.filter(col("_uses") > 1))
    total_keys = covered_rows = min_frequency = 0
    for frequency, key_count in sorted(
        frequencies.groupBy("_uses").count().collect(), reverse=True
    ):
        total_keys += key_count
        if total_keys > max_rows:
            break
        # Correct for selection bias: keys picked by sample count are slightly rarer in the full data.
        min_frequency = frequency
        covered_rows = covered_rows + (frequency - 1) * key_count
    if covered_rows <= MIN_BROADCAST_COVERAGE * sample.count():
        return None
    keys = materialize(frequencies.filter(col("_uses") >= min_frequency).select(on))
    subset_df, metrics = materialize_with_metrics(semi_join(lookup_df, keys))
    # Duplicate keys compress to almost nothing on disk but take their full size in memory.
    return (
        subset_df
        if metrics["rows"] <= 2 * max_rows and can_broadcast(subset_df)
        else None
    )


def _fill_from_lookup(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Fill existing columns of `df` with a left `lookup`. They must be null in matching rows."""
    aliases = {name: f"_late_{name}" for name in lookup_df.drop(on).columns}
    joined_df = lookup(df, lookup_df.withColumnsRenamed(aliases), on)
    filled_columns = {name: coalesce(name, alias) for name, alias in aliases.items()}
    return joined_df.withColumns(filled_columns).select(*df.columns)


def _find_hot_keys(
    sample: DataFrame, lookup_df: DataFrame, key: Sequence[str], rows_per_task: int
) -> DataFrame:
    estimated_counts = sample.groupBy(*key).agg(F.sum("_stands_for").alias("_rows"))
    match_counts = (
        lookup_df.groupBy(*key).agg(count("*").alias("_matches")).filter("_matches > 1")
    )
    joined_rows = col("_rows") * coalesce("_matches", lit(1))
    hot_keys = estimated_counts.join(match_counts, key, "left").filter(
        joined_rows > rows_per_task
    )
    return hot_keys.select(*key, lit(True).alias("_hot"))


def _lookup_with_salt(
    hot_keys: DataFrame,
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    hot_keys, metrics = materialize_with_metrics(hot_keys)
    if not metrics["rows"]:
        return lookup(df, lookup_df, key, how, where)
    num_salts = when(col("_hot"), get_shuffle_partitions(df)).otherwise(1)
    salted_df = lookup(
        df.withColumn("_salt", spark_partition_id()), hot_keys, key, nulls_match=True
    )
    salted_df = salted_df.withColumn("_salt", col("_salt") % num_salts).drop("_hot")
    replicated_df = lookup(lookup_df, hot_keys, key).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup(
        salted_df, replicated_df.drop("_hot"), [*key, "_salt"], how, where
    ).drop("_salt")
