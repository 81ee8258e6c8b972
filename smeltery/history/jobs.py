"""History and point-in-time jobs that run on a snapshot folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.concurrency import run_concurrently
from smeltery.history.customers import (
    CUSTOMER_HISTORY,
    build_customer_history,
    join_customer_asof,
)
from smeltery.history.products import join_product_cost_asof, diff_product_dimensions
from smeltery.incremental.deltas import apply_delta
from smeltery.layers.gold import product_dimension
from smeltery.layers.silver import clean_products, build_silver_from_snapshot
from smeltery.schemas import CUSTOMERS, PRODUCTS
from smeltery.sources.snapshot import PRODUCT_DELTA, read_table
from smeltery.warehouse.store import Warehouse


def dim_customer_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 customer dimension, with a validity interval for each version."""
    history = build_customer_history(read_table(spark, folder, CUSTOMERS))
    return Warehouse.at(spark, root).replace(CUSTOMER_HISTORY, history)


def dim_product_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how the daily extracts would change the product dimension and its surrogate keys."""
    before = build_silver_from_snapshot(spark, folder)
    merged = apply_delta(
        read_table(spark, folder, PRODUCTS),
        read_table(spark, folder, PRODUCT_DELTA),
        "prd_id",
    )
    after = before.with_table(PRODUCTS, clean_products(merged))
    tasks = [partial(product_dimension, silver) for silver in (before, after)]
    return diff_product_dimensions(*run_concurrently(spark, tasks))


def fact_sales_asof_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to the product cost as of its order date and compute the margin."""
    silver = build_silver_from_snapshot(spark, folder)
    return join_product_cost_asof(silver.sales, silver.products)


def fact_sales_asof_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to the customer attributes as of its order date."""
    history = build_customer_history(read_table(spark, folder, CUSTOMERS))
    return join_customer_asof(build_silver_from_snapshot(spark, folder).sales, history)
