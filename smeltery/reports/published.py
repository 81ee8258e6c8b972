"""Run reports against a warehouse's published tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from smeltery.functions.amounts import total
from smeltery.layers.star import PublishedStar, Star
from smeltery.operators.joins import lookup, salted_lookups
from smeltery.reports import customers, fulfilment, products, sales
from smeltery.schemas import SALES, SILVER
from smeltery.warehouse.store import Warehouse

STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "sales_country_category_cube": sales.country_category_cube,
    "sales_by_demographics": sales.by_demographics,
    "top_products_by_country": products.top_by_country,
    "product_yearly_performance": products.yearly_performance,
    "product_report": products.summaries,
    "product_abc_classes": products.abc_classes,
    "shipping_performance": fulfilment.lead_times,
    "customer_report": customers.summaries,
}
SALES_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_monthly_trend": sales.monthly_trend,
    "customer_cohort_retention": customers.cohort_retention,
    "rolling_active_customers": customers.rolling_active,
}
SALES_AS_OF_REPORTS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "open_order_backlog": fulfilment.backlog,
    "customer_rfm_scores": customers.rfm_scores,
}
REPORT_NAMES = sorted([*STAR_REPORTS, *SALES_REPORTS, *SALES_AS_OF_REPORTS])


def run_report(warehouse: Warehouse, name: str, as_of: date) -> DataFrame:
    """Run the named report. `as_of` is the inclusive cutoff date for reports that take one."""
    if name in STAR_REPORTS:
        return STAR_REPORTS[name](PublishedStar(warehouse))
    sales_df = warehouse.read(SILVER[SALES])
    return (
        SALES_REPORTS[name](sales_df)
        if name in SALES_REPORTS
        else SALES_AS_OF_REPORTS[name](sales_df, as_of)
    )


def query_totals_from_catalog(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Aggregate line count, revenue and cost by marital status and category from catalog tables.

    Sales are pre-aggregated by customer and category to reduce the input to the customer join.
    """
    fact_df = spark.table(f"{prefix}gold.fact_sales")
    customers_df = spark.table(f"{prefix}gold.dim_customer").select(
        "customer_key", "marital_status"
    )
    products_df = spark.table(f"{prefix}gold.dim_product").select(
        "product_key", "category", "product_cost"
    )
    measures = {
        "line_count": count("*"),
        "revenue": F.sum("sales_amount"),
        "cost": F.sum(col("quantity").cast("bigint") * col("product_cost")),
    }
    customer_totals_df = (
        salted_lookups(fact_df, {"product_key": products_df})
        .groupBy("customer_key", "category")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        lookup(customer_totals_df, customers_df, "customer_key")
        .groupBy("marital_status", "category")
        .agg(*(total(name).alias(name) for name in measures))
    )
