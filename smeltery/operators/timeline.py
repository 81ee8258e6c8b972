"""Convert events into dense daily or monthly time series.

Rows are aggregated by day or month first, so the windows here run over calendar periods only and
their size does not depend on the data volume.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_sub,
    explode,
    inline,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
    zeroifnull,
)

from smeltery.functions.amounts import total

# (inclusive start date, exclusive end date, amount)
WeightedInterval = tuple[Column, Column, Column]


def sum_intervals_by_day(
    df: DataFrame, intervals: Mapping[str, WeightedInterval], last_day: Column
) -> DataFrame:
    """For each name, sum the intervals that cover each `calendar_date` through `last_day`.

    Each interval becomes two deltas, an increment and a decrement, regardless of its length.
    """
    date_col = "calendar_date"
    counters = list(intervals)
    deltas = [
        struct(
            change_date.alias(date_col),
            lit(name).alias("counter"),
            delta.cast("bigint").alias("step"),
        )
        for name, (start, end, amount) in intervals.items()
        for change_date, delta in ((start, amount), (end, -amount))
    ]
    net_deltas = [
        total(when(col("counter") == name, col("step"))).alias(name)
        for name in counters
    ]
    daily_deltas = df.select(inline(array(*deltas))).groupBy(date_col).agg(*net_deltas)
    date_window = Window.orderBy(date_col)
    running_totals = daily_deltas.select(
        date_col,
        least(date_sub(lead(date_col).over(date_window), 1), last_day).alias(
            "_through"
        ),
        *(F.sum(name).over(date_window).alias(name) for name in counters),
    )
    return running_totals.filter(col(date_col) <= col("_through")).select(
        explode(sequence(date_col, "_through")).alias(date_col), *counters
    )


def fill_missing_months(monthly_df: DataFrame, month_col: str) -> DataFrame:
    """Add a row of zeros for each month that is missing between the first and the last."""
    months_to_next = months_between(
        lead(month_col).over(Window.orderBy(month_col)), month_col
    ).cast("int")
    measures = monthly_df.drop(month_col).columns
    return (
        monthly_df.withColumn("_gap", zeroifnull(months_to_next - 1))
        .withColumn("_offset", explode(sequence(lit(0), "_gap")))
        .select(
            add_months(month_col, "_offset").alias(month_col),
            *(when(col("_offset") > 0, 0).otherwise(col(m)).alias(m) for m in measures),
        )
    )
