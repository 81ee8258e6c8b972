"""Streaming jobs that process all currently available files of a snapshot table, then stop.

Each job uses the warehouse at `root`, or creates one in the shared scratch space. When rerun with
the same `root`, a job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.plans.gold_load import draft_dimensions
from smeltery.schemas import CUSTOMERS, FACT_SALES, SALES, STAR
from smeltery.session import clone_session
from smeltery.sources.snapshot import (
    DEFAULT_LOAD_DATE,
    EXTRACT_LINES,
    SALES_DELTA,
    read_table,
    stream_table,
)
from smeltery.streaming import bronze, customers, sales
from smeltery.streaming.sink import run_available_now
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Warehouse


def stream_bronze_ingest(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Append incoming extract lines to bronze and return loaded and rejected counts per file."""
    warehouse = Warehouse.at(spark, root)
    run_available_now(
        bronze.ingest_lines(stream_table(spark, folder, EXTRACT_LINES), warehouse)
    )
    return bronze.summarize_ingested_files(warehouse)


def stream_customer_upsert(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Upsert each customer's latest record and record count as new records arrive."""
    warehouse = Warehouse.at(spark, root)
    records_df = stream_table(
        clone_session(spark, customers.ROCKSDB_STATE_SETTINGS), folder, CUSTOMERS
    )
    run_available_now(
        customers.upsert_customers(records_df, warehouse),
        customers.quarantine_null_keys(records_df, warehouse),
    )
    return warehouse.read(customers.LIVE_CUSTOMERS)


def stream_fact_sales(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Append incoming order lines to the fact table. Dimensions are built on the first run only."""
    warehouse = Warehouse.at(spark, root)
    if not any(map(warehouse.paths_of, STAR)):
        load = Load(warehouse, DEFAULT_LOAD_DATE)
        load.publish(*draft_dimensions(load, build_silver_from_snapshot(spark, folder)))
    run_available_now(
        sales.append_to_fact(stream_table(spark, folder, SALES), warehouse)
    )
    return warehouse.read(FACT_SALES)


def stream_daily_revenue(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Aggregate line count, units and revenue per order date, deduplicating redelivered lines."""
    warehouse = Warehouse.at(spark, root)
    run_available_now(
        sales.aggregate_daily_revenue(stream_table(spark, folder, SALES), warehouse)
    )
    return warehouse.read(sales.DAILY_REVENUE)


def stream_quality_monitor(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Count the invalid, unmatched and late order lines in each daily extract as it arrives."""
    warehouse = Warehouse.at(spark, root)
    delta_df = stream_table(spark, folder, SALES_DELTA)
    customers_df = read_table(spark, folder, CUSTOMERS)
    run_available_now(sales.monitor_extracts(delta_df, customers_df, warehouse))
    return warehouse.read(sales.EXTRACT_QUALITY)
