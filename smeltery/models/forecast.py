"""Forecast weekly demand per category as the recent level times prior years' seasonality.

Seasonality has two components. Single-week peaks, such as an annual sale, are estimated across all
categories, where they stand out from the noise. Category-specific patterns, such as winter demand,
are estimated from the category's own smoothed history. Without a prior year the forecast is flat.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    median,
    sequence,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from smeltery.functions.amounts import total
from smeltery.layers.star import Star
from smeltery.scratch import materialize

WEEKS_PER_YEAR = 52
LEVEL_WEEKS = 12
SMOOTHING_WEEKS = 2


def forecast_demand(star: Star, first_week: date, num_weeks: int = 12) -> DataFrame:
    """Forecast units per category for `num_weeks` from the Monday `first_week`, using prior sales.

    `baseline_units` is the simple mean of the last `LEVEL_WEEKS`, for comparison. The model counts
    order lines and multiplies by the median units per line, making it robust to outlier quantities.
    """
    if not 0 < num_weeks <= WEEKS_PER_YEAR // 2 - SMOOTHING_WEEKS:
        raise ValueError(
            f"cannot forecast {num_weeks} weeks; the limit is just under half a year"
        )
    weekly_demand = materialize(_aggregate_weekly_demand(star, first_week))
    in_level_period = col("week").between(-LEVEL_WEEKS, -1)
    is_recent = in_level_period & (col("years_back") == 0)
    levels = weekly_demand.groupBy("category").agg(
        (total(when(is_recent, col("units"))) / LEVEL_WEEKS).alias("baseline_units"),
        (total(when(is_recent, col("lines"))) / LEVEL_WEEKS).alias("level"),
        (total(when(in_level_period, col("past_lines"))) / LEVEL_WEEKS).alias(
            "past_level"
        ),
        median("units_per_line").alias("units_per_line"),
    )
    history = weekly_demand.groupBy("category", "week").agg(
        F.sum("past_lines").alias("past_lines")
    )
    horizon = sequence(lit(-SMOOTHING_WEEKS), lit(num_weeks - 1 + SMOOTHING_WEEKS))
    week_window = Window.partitionBy("week")
    smoothing_window = Window.partitionBy("category").orderBy("week")
    smoothing_window = smoothing_window.rowsBetween(-SMOOTHING_WEEKS, SMOOTHING_WEEKS)
    forecast_lines = col("level") * col("common") * col("own")
    return (
        levels.withColumn("week", explode(horizon))
        .join(history, ["category", "week"], "left")
        .withColumn("common", _historical_ratio(col("past_level"), week_window))
        .withColumn(
            "own",
            _historical_ratio(col("past_level") * col("common"), smoothing_window),
        )
        .filter(col("week").between(0, num_weeks - 1))
        .select(
            "category",
            date_add(lit(first_week), col("week") * 7).alias("week_start"),
            "baseline_units",
            (forecast_lines * col("units_per_line")).alias("forecast_units"),
        )
    )


def _aggregate_weekly_demand(star: Star, first_week: date) -> DataFrame:
    """Aggregate demand by category and week offset from the nearest anniversary of `first_week`.

    `past_lines` equals `lines` for prior years with enough history to compute a level.
    """
    week_offset = floor(datediff("order_date", lit(first_week)) / 7)
    years_back = floor((WEEKS_PER_YEAR // 2 - 1 - col("week")) / WEEKS_PER_YEAR)
    year_window = Window.partitionBy("category", "years_back")
    is_comparable = (col("years_back") > 0) & (
        F.min("week").over(year_window) <= -LEVEL_WEEKS
    )
    return (
        star.sales("category", "order_date", "quantity")
        .filter(isnotnull("category") & (col("quantity") > 0))
        .filter(col("order_date") < first_week)
        .groupBy(trim("category").alias("category"), week_offset.alias("week"))
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
        .withColumns(
            {
                "years_back": years_back,
                "week": (col("week") + years_back * WEEKS_PER_YEAR).cast("int"),
                "units_per_line": col("units") / col("lines"),
            }
        )
        .withColumn("past_lines", when(is_comparable, col("lines")))
    )


def _historical_ratio(expected: Column, window: WindowSpec) -> Column:
    """Return the ratio of prior years' order lines to `expected`, or 1 if that is zero or null."""
    actual = zeroifnull(F.sum("past_lines").over(window))
    return coalesce(try_divide(actual, F.sum(expected).over(window)), lit(1.0))
