"""Report jobs that run on a snapshot folder. Each builds only the tables it reads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.layers.star import build_star_from_snapshot
from smeltery.reports import customers, fulfilment, products, sales
from smeltery.sources.snapshot import DEFAULT_LOAD_DATE


def sales_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with year-to-date revenue, moving average and year-over-year ratio."""
    return sales.monthly_trend(build_silver_from_snapshot(spark, folder).sales)


def sales_country_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, orders and customers by year, country and category, with all subtotals."""
    return sales.country_category_cube(build_star_from_snapshot(spark, folder))


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product line by customer age, gender and marital status."""
    return sales.by_demographics(build_star_from_snapshot(spark, folder))


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each country and year."""
    return products.top_by_country(build_star_from_snapshot(spark, folder))


def product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's yearly revenue with its own average and the previous year."""
    return products.yearly_performance(build_star_from_snapshot(spark, folder))


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return order and customer counts, revenue, margin and category share per current product.

    Products with no sales are included.
    """
    return products.summaries(build_star_from_snapshot(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by cumulative revenue: first 80% (A), next 15% (B) and the rest (C)."""
    return products.abc_classes(build_star_from_snapshot(spark, folder))


def shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipping lead times and the late shipment rate per month and country."""
    return fulfilment.lead_times(build_star_from_snapshot(spark, folder))


def open_order_backlog(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the daily backlog of unshipped order lines up to the load date."""
    return fulfilment.backlog(
        build_silver_from_snapshot(spark, folder).sales, load_date
    )


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, revenue, longest order gap and top category per customer.

    Customers with no orders are included.
    """
    return customers.summaries(build_star_from_snapshot(spark, folder))


def customer_rfm_scores(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Score each purchasing customer's recency, frequency and monetary value from 1 to 5."""
    return customers.rfm_scores(
        build_silver_from_snapshot(spark, folder).sales, load_date
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for each cohort of first-time customers."""
    return customers.cohort_retention(build_silver_from_snapshot(spark, folder).sales)


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of new customers and of rolling 1, 7, 28 and 365-day active customers."""
    return customers.rolling_active(build_silver_from_snapshot(spark, folder).sales)
