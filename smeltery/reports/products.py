"""Product reports: revenue, margin, rankings and ABC classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    trim,
    try_divide,
    when,
    year,
    zeroifnull,
)

from smeltery.functions.amounts import margin, total
from smeltery.layers.star import Star
from smeltery.operators.distinct import deduplicate_rows
from smeltery.operators.joins import lookup
from smeltery.operators.ordering import rank_with_running_total
from smeltery.operators.rows import filter_not_null
from smeltery.scratch import materialize, materialize_with_metrics

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of the
# products ranked above it.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def top_by_country(star: Star, places: int = 10) -> DataFrame:
    """Return the top `places` products by revenue for each country and year.

    Spark applies the rank limit within each task before the window shuffle, so a large country
    does not send all its products to a single task.
    """
    lines_df = star.sales(
        "country", "order_date", "product_key", "sales_amount", "quantity"
    )
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        desc("revenue"), "product_key"
    )
    top_products_df = (
        filter_not_null(lines_df, "country", "order_date", "product_key")
        .groupBy("country", year("order_date").alias("order_year"), "product_key")
        .agg(total("sales_amount").alias("revenue"), total("quantity").alias("units"))
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= places)
    )
    names_df = star.products.select("product_key", "product_number", "product_name")
    return top_products_df.join(names_df, "product_key").select(
        "country", "order_year", "sales_rank", *names_df.columns, "revenue", "units"
    )


def yearly_performance(star: Star) -> DataFrame:
    """Compare each product's yearly revenue with its own average and the previous calendar year."""
    lines_df = star.sales("product_key", "order_date", "sales_amount")
    product_window = Window.partitionBy("product_key")
    previous_year_window = product_window.orderBy("order_year").rangeBetween(-1, -1)
    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    trend = (
        when(revenue > previous_revenue, "Increase")
        .when(revenue < previous_revenue, "Decrease")
        .when(revenue == previous_revenue, "Same")
    )
    return (
        filter_not_null(lines_df, "product_key", "order_date")
        .groupBy("product_key", year("order_date").alias("order_year"))
        .agg(total("sales_amount").alias("revenue"))
        .withColumn("average_revenue", avg(revenue).over(product_window))
        .withColumn("previous_revenue", F.max(revenue).over(previous_year_window))
        .withColumn("trend", trend)
    )


def summaries(star: Star) -> DataFrame:
    """Summarize order and customer counts, revenue, margin and category share per current product.

    Products with no sales are included.
    """
    lines_df = star.sales(
        "product_key",
        "order_number",
        "customer_key",
        "order_date",
        "sales_amount",
        "quantity",
    )
    lines_df, metrics = materialize_with_metrics(
        filter_not_null(lines_df, "product_key")
    )
    has_margin_inputs = isnotnull("sales_amount") & isnotnull("quantity")
    totals_df = lines_df.groupBy("product_key").agg(
        F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("revenue"),
        F.sum(when(has_margin_inputs, col("quantity"))).alias("costed_units"),
        F.sum(when(has_margin_inputs, col("sales_amount"))).alias("costed_revenue"),
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
    )
    # Compute distinct counts separately. In the aggregation above, every distinct order and
    # customer of a product would carry its own copy of all the aggregation buffers.
    for column, name in (
        ("order_number", "order_count"),
        ("customer_key", "customer_count"),
    ):
        pairs_df = filter_not_null(lines_df, column).select("product_key", column)
        grouped_pairs = deduplicate_rows(pairs_df, metrics["rows"]).groupBy(
            "product_key"
        )
        totals_df = totals_df.join(
            grouped_pairs.agg(count("*").alias(name)), "product_key", "left"
        )
    product_margin = margin(
        col("costed_revenue"), col("costed_units"), col("product_cost")
    )
    measure_cols = ["order_count", "customer_count", "units", "revenue"]
    products_df = materialize(
        star.products.join(totals_df, "product_key", "left").select(
            "product_key",
            "product_number",
            trim("category").alias("category"),
            *(zeroifnull(name).alias(name) for name in measure_cols),
            zeroifnull(product_margin).alias("margin"),
            "first_sale",
            "last_sale",
        )
    )
    # Use a join because a window would shuffle an entire category into one task.
    category_totals_df = products_df.groupBy("category").agg(
        F.sum("revenue").alias("_total")
    )
    return (
        lookup(products_df, category_totals_df, "category", nulls_match=True)
        .withColumn("category_share", try_divide("revenue", "_total"))
        .drop("_total")
    )


def abc_classes(star: Star) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue_df = (
        filter_not_null(star.sales("product_key", "sales_amount"), "product_key")
        .groupBy("product_key")
        .agg(F.sum("sales_amount").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked_df = rank_with_running_total(
        revenue_df, [desc("revenue"), "product_key"], "revenue"
    )
    preceding_total = _to_wide_decimal(col("running_total") - col("revenue"))
    grand_total = _to_wide_decimal(col("grand_total"))
    class_exprs = [
        when(preceding_total * 100 < grand_total * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked_df.select(
        "product_key",
        "revenue",
        col("rank").alias("sales_rank"),
        (col("running_total") / col("grand_total")).alias("cumulative_share"),
        coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def _to_wide_decimal(amount: Column) -> Column:
    return amount.cast("decimal(25, 0)")
