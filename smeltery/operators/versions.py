"""Operators for tables that hold multiple versions of a record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Number of salt buckets for versions that share a key and a day.
RUNS_PER_DAY = 256


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per `key` by `order` (nulls lowest), plus named per-key `aggregates`.

    The remaining columns break ties from left to right, so the result is deterministic. Partial
    aggregation reduces each partition to one row per key before the shuffle. Supports streaming.
    """
    sort_cols = [*order, *(name for name in rows.columns if name not in (*key, *order))]
    return (
        rows.groupBy(*key)
        .agg(
            F.max(struct(*sort_cols)).alias("_latest"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .select(*key, "_latest.*", *aggregates)
        .select(*rows.columns, *aggregates)
    )


def close_intervals(
    rows: DataFrame, key: str, start: str, ties: Sequence[str], end: str
) -> DataFrame:
    """Set `end` to the day before the next version of the same `key` starts; null for the last.

    Versions are ordered by `start`, a date or timestamp, and then by the tie-breakers in `ties`.

    A window partitioned only by key would send a hot key to one task, so the versions of each key
    and day are salted into buckets first. All but the last version in a bucket are superseded on
    the same day, whichever bucket holds their successor. Only the last version of each bucket, at
    most `RUNS_PER_DAY` per day, enters the per-key window.
    """
    order = [start, *ties]
    salt = pmod(xxhash64(*order, spark_partition_id()), lit(RUNS_PER_DAY))
    salted_df = rows.withColumns({"_day": col(start).cast("date"), "_salt": salt})

    bucket_window = Window.partitionBy(key, "_day", "_salt").orderBy(*order)
    flagged_df = salted_df.withColumn(
        "_superseded", lead("_salt").over(bucket_window).isNotNull()
    )

    is_superseded = col("_superseded")
    superseded_bucket = when(is_superseded, struct("_day", "_salt"))
    version_window = Window.partitionBy(key, superseded_bucket).orderBy(*order)
    next_start = when(is_superseded, col("_day")).otherwise(
        lead("_day").over(version_window)
    )
    return flagged_df.withColumn(end, date_sub(next_start, 1)).drop(
        "_day", "_salt", "_superseded"
    )
