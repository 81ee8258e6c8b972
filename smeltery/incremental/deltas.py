"""Compute the changes in a delta: source rows with an `extract_date`, from one or more extracts.

A daily extract contains all rows for each key it includes, such as all lines of an order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from smeltery.operators.joins import semi_join, anti_join
from smeltery.operators.rows import union_by_name, filter_not_null


def get_rows_to_upsert(
    target_df: DataFrame, delta_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest extract's rows per non-null `key`, unless the target is as new or newer.

    This makes merges idempotent and independent of the order in which extracts arrive.
    """
    key_dates_df = filter_not_null(delta_df, key).select(
        key, "extract_date", lit(False).alias("merged")
    )
    if "extract_date" in target_df.columns:
        # This predicate is pushed down to the file scan, skipping rows from earlier extracts.
        is_recent = col("extract_date") >= delta_df.agg(F.min("extract_date")).scalar()
        key_dates_df = key_dates_df.union(
            target_df.filter(is_recent).select(key, "extract_date", lit(True))
        )
    pending_keys_df = (
        key_dates_df.groupBy(key)
        .agg(
            F.max("extract_date").alias("extract_date"),
            F.max(when(col("merged"), col("extract_date"))).alias("merged_through"),
        )
        .filter(~col("extract_date").eqNullSafe(col("merged_through")))
    )
    return semi_join(delta_df, pending_keys_df.select(key, "extract_date"))


def apply_delta(target_df: DataFrame, delta_df: DataFrame, key: str) -> DataFrame:
    """Return the result of merging `delta_df` into `target_df`, without writing anything."""
    upserts_df = get_rows_to_upsert(target_df, delta_df, key)
    return union_by_name([anti_join(target_df, upserts_df.select(key)), upserts_df])
