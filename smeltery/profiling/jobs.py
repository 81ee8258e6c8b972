"""Profiling and approximate aggregation jobs that run on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.functions.keys import match_key
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.profiling import columns, sales
from smeltery.schemas import SOURCE_COLUMNS
from smeltery.sources.snapshot import read_sources
from smeltery.warehouse.store import Warehouse


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, padding, length and cardinality of raw columns to inform cleaning rules."""
    sources = read_sources(spark, folder)
    return columns.profile_columns({name: sources[name] for name in SOURCE_COLUMNS})


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers and products on about 1% or more of order lines, such as shared accounts."""
    keys = {"sls_cust_id": col("sls_cust_id"), "sls_prd_key": match_key("sls_prd_key")}
    return columns.find_heavy_hitters(read_sources(spark, folder).sales, keys)


def approx_distinct_buyers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish buyer sketches per product and year, then estimate all rollups from them."""
    sketches_df = sales.buyer_sketches(build_silver_from_snapshot(spark, folder).sales)
    return sales.estimate_distinct_buyers(
        Warehouse.at(spark, root).replace(sales.BUYER_SKETCHES, sketches_df)
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value for each month."""
    return sales.estimate_order_value_quantiles(
        build_silver_from_snapshot(spark, folder).sales
    )
