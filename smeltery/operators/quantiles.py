"""Exact integer quantiles. Spark's built-ins hold all values of a group in one task's memory."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

# A band is a bucket of 2 ** BAND_BITS consecutive values.
BAND_BITS = 16


def histogram_quantile(
    quantile: Fraction, value: Column, cumulative_count: Column, total_count: Column
) -> Column:
    """Aggregate a histogram to the value at rank ceil(`quantile` * `total_count`).

    `cumulative_count` is the number of rows less than or equal to `value`.
    """
    return F.min(
        when(
            cumulative_count * quantile.denominator >= total_count * quantile.numerator,
            value,
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute `count`, `min`, `max` and each named quantile per group; see `histogram_quantile`.

    Rows with a null in `group_cols` or `value_col` are dropped. Equal values are pre-aggregated
    before the shuffle. Cumulative counts are then computed within each band of values and across
    bands, so no single task has to hold even the distinct values of a group.
    """
    band_key = [*group_cols, "_band"]
    histogram = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
        .dropna()
        .withColumn("_band", shiftright(value_col, BAND_BITS))
        .repartition(*band_key)
    )
    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        histogram.groupBy(*band_key)
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *band_key,
            (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
                "_below"
            ),
            F.sum("_rows").over(group_window).alias("_count"),
        )
    )
    band_cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*band_key).orderBy(value_col)
    )
    cumulative_count = col("_below") + col("_within")
    return (
        histogram.withColumn("_within", band_cumulative_count)
        .join(band_offsets, band_key)
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("count"),
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            *(
                histogram_quantile(
                    quantile, col(value_col), cumulative_count, col("_count")
                ).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )
