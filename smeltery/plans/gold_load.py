"""Load the gold layer from silver and export it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from smeltery.concurrency import run_concurrently
from smeltery.layers.gold import (
    build_customer_dimension,
    build_date_dimension,
    build_sales_fact,
    product_dimension,
)
from smeltery.layers.star import PublishedStar, Star
from smeltery.schemas import (
    CHANGES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    RETIRED_ROWS,
    SourceTables,
)
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import BIGINT, DATE, INT, TEXT, Table

EXPORTED_ATTRIBUTES = (
    "customer_number",
    "country",
    "gender",
    "marital_status",
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
)
SALES_EXPORT = Table(
    "export",
    "flat_sales",
    {
        "order_year": INT,
        "order_number": TEXT,
        "order_date": DATE,
        **dict.fromkeys(EXPORTED_ATTRIBUTES, TEXT),
        "sales_amount": BIGINT,
        "quantity": INT,
    },
    folders={"year": "coalesce(CAST(order_year AS STRING), 'undated')"},
)


def draft_table(load: Load, table: Table, build: Callable[[], DataFrame]) -> Draft:
    """Build and write a draft of one table, recording it as a step in the load journal."""
    with load.step(table.layer, table.name) as step:
        draft = load.warehouse.write(table, build())
        step.row_count = draft.metrics["rows"]
    return draft


def draft_dimensions(load: Load, silver: SourceTables) -> list[Draft]:
    """Build and write drafts of the customer and product dimensions concurrently."""
    return run_concurrently(
        load.warehouse.spark,
        [
            lambda: draft_table(
                load, DIM_CUSTOMER, lambda: build_customer_dimension(silver)
            ),
            lambda: draft_table(load, DIM_PRODUCT, lambda: product_dimension(silver)),
        ],
    )


def load_star(load: Load, silver: SourceTables) -> Star:
    """Overwrite both dimensions and the fact table, and return the published star schema.

    Each load regenerates the surrogate keys, so an old fact table would reference the wrong rows
    of a new dimension. The three tables are therefore published atomically.
    """
    warehouse = load.warehouse
    with load.step("gold"):
        dimensions = draft_dimensions(load, silver)
        customers, products = map(warehouse.read_draft, dimensions)
        fact = draft_table(
            load,
            FACT_SALES,
            lambda: build_sales_fact(silver.sales, customers, products),
        )
        stale_key_tables = filter(
            warehouse.has, [*RETIRED_ROWS.values(), *CHANGES.values()]
        )
        load.publish(
            *dimensions, fact, *(Draft(table, []) for table in stale_key_tables)
        )
    return PublishedStar(warehouse)


def load_calendar(load: Load, silver: SourceTables) -> None:
    """Overwrite the date dimension. Its keys are stable, so it is published independently."""
    load.publish(
        draft_table(load, DIM_DATE, lambda: build_date_dimension(silver.sales))
    )


def export_sales(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite the denormalized sales export, partitioned by order year."""
    sales_df = star.sales(
        *(name for name in SALES_EXPORT.columns if name != "order_year")
    )
    return warehouse.replace(
        SALES_EXPORT, sales_df.withColumn("order_year", year("order_date"))
    )
