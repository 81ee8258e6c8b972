"""Row deduplication with per-task memory that does not grow with the table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from smeltery.operators.joins import lookup
from smeltery.scratch import materialize

ROWS_PER_TASK = 500_000
# Number of rows sampled per task to detect frequent rows.
SAMPLES_PER_TASK = 500
# A row is frequent if it occurs in the sample more than this many times.
FREQUENT_ROW_THRESHOLD = 20


def deduplicate_rows(
    df: DataFrame, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute `df.distinct()` for about `row_count` materialized rows, most of them unique.

    Spark's partial aggregation would hold every distinct row of an input partition in memory while
    barely reducing the shuffle. Instead, rows are repartitioned first, with the partition count
    based on `row_count`. Rows frequent enough to cause skew are detected by sampling and bypass
    the shuffle.
    """
    sample = df.sample(min(1.0, SAMPLES_PER_TASK / rows_per_task), seed=0)
    sample_counts = sample.groupBy(*df.columns).agg(count("*").alias("_sampled"))
    frequent_df = materialize(
        sample_counts.filter(col("_sampled") > FREQUENT_ROW_THRESHOLD).drop("_sampled")
    )
    infrequent_df = lookup(df, frequent_df, df.columns, "left_anti", nulls_match=True)
    repartitioned_df = infrequent_df.repartition(
        2 + row_count // rows_per_task, *df.columns
    )
    return repartitioned_df.distinct().union(frequent_df)
