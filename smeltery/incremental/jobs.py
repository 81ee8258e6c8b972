"""Jobs that load a table from a snapshot folder and then apply the snapshot's daily extracts.

Each job uses the warehouse at `root`, or a new one in the shared scratch space. The initial load
is skipped if the table already exists, so a rerun applies only new changes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.concurrency import run_concurrently
from smeltery.incremental import stable_keys
from smeltery.incremental.dimensions import sync_dimensions, get_sync_outcomes
from smeltery.incremental.mart import MONTHLY_PRODUCTS, ensure_mart
from smeltery.incremental.merges import KEPT, merge_delta
from smeltery.incremental.star import update_star
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.operators.rows import union_by_name
from smeltery.plans.gold_load import draft_dimensions
from smeltery.plans.refresh import refine, refresh
from smeltery.plans.silver_load import load_silver
from smeltery.reports.published import query_totals_from_catalog
from smeltery.schemas import (
    BRONZE,
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_SALES,
    PRODUCTS,
    SALES,
    SILVER,
)
from smeltery.scratch import materialize
from smeltery.sources.extracts import extracts_from_line_table
from smeltery.sources.snapshot import (
    CUSTOMER_DELTA,
    DEFAULT_LOAD_DATE,
    DELTAS,
    EXTRACT_LINES,
    read_sources,
    read_table,
)
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.table import Table


def _merge_deltas(warehouse: Warehouse, folder: str, *table_names: str) -> None:
    deltas = {
        name: read_table(warehouse.spark, folder, DELTAS[name]) for name in table_names
    }
    run_concurrently(
        warehouse.spark,
        [partial(merge_delta, warehouse, *item) for item in deltas.items()],
    )


def _load_star_if_missing(warehouse: Warehouse, folder: str) -> None:
    sources = read_sources(warehouse.spark, folder)
    if not warehouse.mark(FACT_SALES.full_name):
        refine(Load.begin(warehouse, DEFAULT_LOAD_DATE), sources)
    _load_table_if_missing(warehouse, BRONZE[PRODUCTS], sources.products)


def _load_table_if_missing(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    if not warehouse.paths_of(table):
        warehouse.replace(table, df)


def merge_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Upsert the daily customer extracts into silver; mark rows inserted, updated or kept."""
    warehouse = Warehouse.at(spark, root)
    _load_table_if_missing(
        warehouse,
        SILVER[CUSTOMERS],
        build_silver_from_snapshot(spark, folder).customers,
    )
    _merge_deltas(warehouse, folder, CUSTOMERS)
    return warehouse.read(SILVER[CUSTOMERS], "extract_date", "outcome").fillna(
        {"outcome": KEPT}
    )


def merge_product_versions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge new, backdated and corrected product versions and recompute their validity periods."""
    warehouse = Warehouse.at(spark, root)
    raw_df = read_table(spark, folder, PRODUCTS)
    cleaned_df = build_silver_from_snapshot(spark, folder).products
    run_concurrently(
        spark,
        [
            lambda: _load_table_if_missing(warehouse, BRONZE[PRODUCTS], raw_df),
            lambda: _load_table_if_missing(warehouse, SILVER[PRODUCTS], cleaned_df),
        ],
    )
    _merge_deltas(warehouse, folder, PRODUCTS)
    return warehouse.read(SILVER[PRODUCTS], "extract_date")


def merge_sales_orders(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert new and late-arriving orders into silver sales, and fully replace re-sent orders."""
    warehouse = Warehouse.at(spark, root)
    _load_table_if_missing(
        warehouse, SILVER[SALES], build_silver_from_snapshot(spark, folder).sales
    )
    _merge_deltas(warehouse, folder, SALES)
    return warehouse.read(SILVER[SALES], "extract_date")


def monthly_mart_incremental(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update monthly product totals with new, late-arriving and re-sent orders."""
    warehouse = Warehouse.at(spark, root)
    _load_table_if_missing(
        warehouse, SILVER[SALES], build_silver_from_snapshot(spark, folder).sales
    )
    ensure_mart(warehouse)
    _merge_deltas(warehouse, folder, SALES)
    return warehouse.read(MONTHLY_PRODUCTS)


def gold_dimension_sync(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge daily customers and products, then sync both dimensions, preserving surrogate keys."""
    warehouse = Warehouse.at(spark, root)
    sources = read_sources(spark, folder)
    if not warehouse.mark(DIM_CUSTOMER.full_name):
        load = Load.begin(warehouse, DEFAULT_LOAD_DATE)
        load_silver(load, sources, [name for name in SILVER if name != SALES])
        load.publish(*draft_dimensions(load, warehouse.read_layer(SILVER)))
    _load_table_if_missing(warehouse, BRONZE[PRODUCTS], sources.products)
    _merge_deltas(warehouse, folder, CUSTOMERS, PRODUCTS)
    sync_dimensions(warehouse)
    return get_sync_outcomes(warehouse)


def gold_fact_incremental(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge all daily extracts and update the star schema, preserving its surrogate keys."""
    warehouse = Warehouse.at(spark, root)
    _load_star_if_missing(warehouse, folder)
    _merge_deltas(warehouse, folder, *DELTAS)
    update_star(warehouse)
    return warehouse.read(FACT_SALES)


def catalog_follows_loads(
    spark: SparkSession, folder: str, prefix: str = ""
) -> DataFrame:
    """Load, merge and refresh a new warehouse, querying totals via the catalog after each stage."""
    warehouse = Warehouse.at(spark, None)
    warehouse.follow_in_catalog(prefix)

    def capture_totals(stage: int) -> DataFrame:
        return materialize(query_totals_from_catalog(spark, prefix)).select(
            lit(stage).alias("stage"), "*"
        )

    _load_star_if_missing(warehouse, folder)
    after_load_df = capture_totals(1)
    _merge_deltas(warehouse, folder, *DELTAS)
    update_star(warehouse)
    after_merge_df = capture_totals(2)
    extracts = extracts_from_line_table(read_table(spark, folder, EXTRACT_LINES))
    refresh(Load.begin(warehouse, DEFAULT_LOAD_DATE), extracts)
    return union_by_name([after_load_df, after_merge_df, capture_totals(3)])


def dim_customer_stable_keys(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Assign keys to new customers without changing existing keys, so stored facts stay valid."""
    warehouse = Warehouse.at(spark, root)
    for table_name in (CUSTOMERS, CUSTOMER_DELTA):
        stable_keys.assign_customer_keys(
            warehouse, read_table(spark, folder, table_name)
        )
    return warehouse.read(stable_keys.CUSTOMER_KEYS)


def fact_late_customer_repair(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Backfill keys for late-arriving customers and return all sales that preceded their customer."""
    warehouse = Warehouse.at(spark, root)
    if not warehouse.has(stable_keys.STABLE_FACT):
        stable_keys.assign_customer_keys(
            warehouse, read_table(spark, folder, CUSTOMERS)
        )
        stable_keys.write_stable_fact(
            warehouse, build_silver_from_snapshot(spark, folder).sales
        )
    stable_keys.assign_customer_keys(
        warehouse, read_table(spark, folder, CUSTOMER_DELTA)
    )
    stable_keys.backfill_late_customer_keys(warehouse)
    return stable_keys.get_late_customer_lines(warehouse)
