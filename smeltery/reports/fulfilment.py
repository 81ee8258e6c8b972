"""Fulfilment reports: shipping lead times and open order backlog."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from smeltery.functions.dates import truncate_to_month
from smeltery.layers.star import Star
from smeltery.operators.quantiles import histogram_quantile
from smeltery.operators.rows import filter_not_null
from smeltery.operators.timeline import sum_intervals_by_day

LEAD_TIME_QUANTILES = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}


def lead_times(star: Star) -> DataFrame:
    """Compute exact lead time quantiles and the late shipment rate per month and country.

    The quantiles are derived from a histogram with one row per lead time in days.
    """
    order_date, ship_date, due_date = map(col, ["order_date", "ship_date", "due_date"])
    lines_df = filter_not_null(
        star.sales("country", "order_date", "ship_date", "due_date"), "order_date"
    )
    is_shipped = ship_date >= order_date
    histogram_df = lines_df.groupBy(
        truncate_to_month(order_date).alias("order_month"),
        "country",
        when(is_shipped, datediff(ship_date, order_date)).alias("days"),
    ).agg(
        count("*").alias("lines"),
        count_if(is_shipped).alias("shipped"),
        count_if(is_shipped & due_date.isNotNull()).alias("with_due_date"),
        count_if(is_shipped & (ship_date > due_date)).alias("late"),
    )
    window = Window.partitionBy("order_month", "country")
    return (
        histogram_df.withColumn("so_far", F.sum("shipped").over(window.orderBy("days")))
        .withColumn("in_all", F.sum("shipped").over(window))
        .groupBy("order_month", "country")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("shipped").alias("shipped_count"),
            *(
                histogram_quantile(
                    quantile, col("days"), col("so_far"), col("in_all")
                ).alias(name)
                for name, quantile in LEAD_TIME_QUANTILES.items()
            ),
            try_divide(F.sum("late"), F.sum("with_due_date")).alias("late_share"),
        )
    )


def backlog(sales: DataFrame, through: date) -> DataFrame:
    """Compute the daily count and value of unshipped order lines, and the number overdue."""
    order_date, ship_date, due_date = map(
        col, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    )
    overdue_from = when(
        due_date < ship_date, greatest(order_date, date_add(due_date, 1))
    ).otherwise(ship_date)
    open_lines_df = (
        sales.filter(ship_date > order_date)
        .groupBy(order_date, ship_date, overdue_from.alias("overdue_from"))
        .agg(count("*").alias("lines"), F.sum("sls_sales").alias("amount"))
    )
    intervals = {
        "open_lines": (order_date, ship_date, col("lines")),
        "open_amount": (order_date, ship_date, col("amount")),
        "overdue_lines": (col("overdue_from"), ship_date, col("lines")),
    }
    return sum_intervals_by_day(open_lines_df, intervals, lit(through))
