"""Jobs that load one table or one layer from a snapshot folder and return what they published.

Each job writes to the warehouse at `root`, or to a new one in the shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.layers.bronze import find_line_table_rejects
from smeltery.layers.gold import build_customer_dimension, product_dimension
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.layers.star import build_star_from_snapshot
from smeltery.plans.gold_load import draft_table, export_sales, load_calendar, load_star
from smeltery.plans.refresh import refresh
from smeltery.plans.silver_load import load_silver
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    REJECTED_LINES,
    SALES,
    SILVER,
)
from smeltery.sources.extracts import extracts_from_line_table
from smeltery.sources.snapshot import (
    DEFAULT_LOAD_DATE,
    EXTRACT_LINES,
    read_sources,
    read_table,
)
from smeltery.warehouse.journal import Load, read_journal
from smeltery.warehouse.store import Warehouse


def _begin_load(
    spark: SparkSession, root: str | None, load_date: date = DEFAULT_LOAD_DATE
) -> Load:
    return Load.begin(Warehouse.at(spark, root), load_date)


def _read_silver_table(load: Load, folder: str, table_name: str) -> DataFrame:
    load_silver(load, read_sources(load.warehouse.spark, folder), [table_name])
    return load.warehouse.read(SILVER[table_name])


def bronze_rejects(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine every extract line that a load would reject, with its position and the reason."""
    rejects = find_line_table_rejects(read_table(spark, folder, EXTRACT_LINES))
    return Warehouse.at(spark, root).replace(REJECTED_LINES, rejects)


def silver_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Clean all six sources into silver; report rows in and out, nulls and duration per table."""
    return load_silver(
        _begin_load(spark, root, load_date), read_sources(spark, folder)
    ).report()


def silver_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish each customer's latest CRM record, with names trimmed and codes mapped to labels."""
    return _read_silver_table(_begin_load(spark, root), folder, CUSTOMERS)


def silver_products(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the product versions, each valid until the day before the next one starts."""
    return _read_silver_table(_begin_load(spark, root), folder, PRODUCTS)


def silver_sales(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the order lines with parsed dates and corrected amounts, and list invalid dates."""
    return _read_silver_table(_begin_load(spark, root), folder, SALES)


def silver_demographics(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Publish ERP birth dates and genders, keyed by CRM customer key."""
    return _read_silver_table(_begin_load(spark, root, load_date), folder, DEMOGRAPHICS)


def silver_locations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish standardized ERP country names, keyed by CRM customer key."""
    return _read_silver_table(_begin_load(spark, root), folder, LOCATIONS)


def silver_categories(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the ERP category list unchanged."""
    return _read_silver_table(_begin_load(spark, root), folder, CATEGORIES)


def gold_dim_customer(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Publish only the customer dimension, in a new warehouse so that no fact has stale keys."""
    load = _begin_load(spark, None, load_date)
    silver = build_silver_from_snapshot(spark, folder, load_date)
    load.publish(
        draft_table(load, DIM_CUSTOMER, lambda: build_customer_dimension(silver))
    )
    return load.warehouse.read(DIM_CUSTOMER)


def gold_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Publish only the product dimension, in a new warehouse so that no fact has stale keys."""
    load = _begin_load(spark, None)
    silver = build_silver_from_snapshot(spark, folder)
    load.publish(draft_table(load, DIM_PRODUCT, lambda: product_dimension(silver)))
    return load.warehouse.read(DIM_PRODUCT)


def gold_dim_date(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the date dimension covering the order, ship and due dates."""
    load = _begin_load(spark, root)
    load_calendar(load, build_silver_from_snapshot(spark, folder))
    return load.warehouse.read(DIM_DATE)


def gold_fact_sales(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Publish the sales fact table together with the two dimensions that it references."""
    load = _begin_load(spark, root, load_date)
    load_star(load, build_silver_from_snapshot(spark, folder, load_date))
    return load.warehouse.read(FACT_SALES)


def gold_sales_export(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalized reporting table, partitioned by order year."""
    return export_sales(
        Warehouse.at(spark, root), build_star_from_snapshot(spark, folder)
    )


def load_audit(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
    max_rejects: int | None = None,
) -> DataFrame:
    """Load all layers from extract lines; return each step's status, time, row count and error."""
    load = _begin_load(spark, root, load_date)
    extracts = extracts_from_line_table(read_table(spark, folder, EXTRACT_LINES))
    try:
        refresh(load, extracts, max_rejects)
    except Exception as error:
        if error not in load.errors:
            raise
    journal = read_journal(load.warehouse)
    return journal.filter(journal.load_id == load.load_id).drop("load_id", "started_at")
