"""Sales reports: revenue by month, by country and category, and by customer demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lag,
    trim,
    try_divide,
    when,
    year,
)

from smeltery.functions.amounts import total
from smeltery.functions.codes import UNKNOWN, coalesce_or_unknown
from smeltery.functions.dates import completed_years, truncate_to_month
from smeltery.layers.star import Star
from smeltery.operators.cube import cube_distinct, rollup_level
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.operators.timeline import fill_missing_months
from smeltery.scratch import materialize

# Maps each product line to its pivoted revenue column.
PRODUCT_LINE_COLUMNS = {
    "Mountain": "mountain_revenue",
    "Road": "road_revenue",
    "Touring": "touring_revenue",
    "Other Sales": "other_revenue",
    UNKNOWN: "unknown_revenue",
}


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate monthly sales with year-to-date, moving average and year-over-year revenue."""
    monthly_df = (
        filter_not_null(sales, "sls_order_dt")
        .groupBy(truncate_to_month("sls_order_dt").alias("order_month"))
        .agg(
            count_distinct("sls_ord_num").alias("order_count"),
            count_distinct("sls_cust_id").alias("customer_count"),
            total("sls_quantity").alias("units"),
            total("sls_sales").alias("revenue"),
        )
    )
    # These windows process only one row per month, regardless of the number of order lines.
    global_window = Window.orderBy("order_month")
    ytd_window = Window.partitionBy(year("order_month")).orderBy("order_month")
    return fill_missing_months(monthly_df, "order_month").withColumns(
        {
            "ytd_revenue": F.sum("revenue").over(ytd_window),
            "moving_average": avg("revenue").over(global_window.rowsBetween(-2, 0)),
            "year_ratio": try_divide("revenue", lag("revenue", 12).over(global_window)),
        }
    )


def country_category_cube(star: Star) -> DataFrame:
    """Build a cube of lines, revenue, orders and customers by year, country and category."""
    dimensions = ["order_year", "country", "category"]
    distinct_cols = {"order_number": "order_count", "customer_key": "customer_count"}
    lines_df = materialize(
        star.sales(*distinct_cols, "order_date", "country", "category", "sales_amount")
        .withColumns({"order_year": year("order_date"), "category": trim("category")})
        .drop("order_date")
    )
    totals_df = (
        lines_df.groupBy(*dimensions)
        .agg(count("*").alias("lines"), F.sum("sales_amount").alias("amount"))
        .cube(*dimensions)
        .agg(
            rollup_level(dimensions),
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    distinct_count_dfs = [
        cube_distinct(lines_df, dimensions, column, name)
        for column, name in distinct_cols.items()
    ]
    measures = ["line_count", "revenue", *distinct_cols.values()]
    return (
        union_by_name([totals_df, *distinct_count_dfs])
        .groupBy("rollup_level", *dimensions)
        .agg(*(total(name).alias(name) for name in measures))
    )


def by_demographics(star: Star) -> DataFrame:
    """Aggregate revenue by age at purchase, gender and marital status, pivoted by product line."""
    customer_cols = ["customer_key", "birthdate", "gender", "marital_status"]
    lines_df = star.sales(*customer_cols, "order_date", "product_line", "sales_amount")
    age = completed_years("birthdate", "order_date")
    pivot_aggs = [
        total(
            when(
                coalesce_or_unknown("product_line") == product_line, col("sales_amount")
            )
        ).alias(name)
        for product_line, name in PRODUCT_LINE_COLUMNS.items()
    ]
    return (
        filter_not_null(lines_df, "customer_key")
        .groupBy((age - age % 10).alias("age_decade"), "gender", "marital_status")
        .agg(
            count_distinct("customer_key").alias("customer_count"),
            total("sales_amount").alias("revenue"),
            *pivot_aggs,
        )
    )
