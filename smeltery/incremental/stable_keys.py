"""Stable customer surrogate keys and a fact table that supports late-arriving customers.

A full load regenerates the star schema's surrogate keys. Consumers that retain facts across loads
should use these keys instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from smeltery.layers.gold import SALES_COLUMN_MAP
from smeltery.operators.joins import anti_join, lookup, salted_lookup
from smeltery.operators.ordering import number_rows
from smeltery.operators.rows import filter_not_null
from smeltery.schemas import FACT_SALES
from smeltery.scratch import materialize
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.table import BIGINT, DATE, TEXT, Table

CUSTOMER_KEYS = Table(
    "gold",
    "customer_keys",
    {"customer_key": BIGINT, "customer_id": BIGINT, "first_extract": DATE},
)
LAST_CUSTOMER_KEY = "last_customer_key"

LATE_CUSTOMER_CONDITION = "customer_key IS NULL AND customer_id IS NOT NULL"
# Lines with an unresolved customer have their own partition, so a backfill reads only those.
STABLE_FACT = Table(
    "gold",
    "fact_sales_stable",
    {
        **{name: FACT_SALES.columns[name] for name in SALES_COLUMN_MAP.values()},
        "product_number": TEXT,
        "customer_id": BIGINT,
        "customer_key": BIGINT,
    },
    tracking={"resolved_on": DATE},
    folders={"awaiting": LATE_CUSTOMER_CONDITION},
)


def assign_customer_keys(warehouse: Warehouse, crm_df: DataFrame) -> None:
    """Assign sequential surrogate keys to new customer ids, ordered by first extract date and id.

    `crm_df` holds CRM customer records from a full load, or from a delta with an `extract_date`.
    """
    extract_date = (
        col("extract_date") if "extract_date" in crm_df.columns else lit(None)
    )
    ids_df = (
        filter_not_null(crm_df, "cst_id")
        .groupBy(col("cst_id").alias("customer_id"))
        .agg(F.min(extract_date.cast("date")).alias("first_extract"))
    )
    last_key = warehouse.mark(LAST_CUSTOMER_KEY) or 0
    new_ids_df = anti_join(ids_df, warehouse.read(CUSTOMER_KEYS).select("customer_id"))
    keyed_df = number_rows(
        new_ids_df, "customer_key", ["first_extract", "customer_id"], after=last_key
    )
    draft = warehouse.write(CUSTOMER_KEYS, keyed_df)
    warehouse.publish(
        warehouse.appended(draft),
        marks={LAST_CUSTOMER_KEY: last_key + draft.metrics["rows"]},
    )


def write_stable_fact(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Overwrite the fact table with silver sales. Unmatched customers get a null `customer_key`."""
    column_map = {
        **SALES_COLUMN_MAP,
        "sls_prd_key": "product_number",
        "sls_cust_id": "customer_id",
    }
    lines_df = sales_df.withColumnsRenamed(column_map)
    keys_df = warehouse.read(CUSTOMER_KEYS)
    warehouse.replace(STABLE_FACT, salted_lookup(lines_df, keys_df, "customer_id"))


def backfill_late_customer_keys(warehouse: Warehouse) -> None:
    """Backfill `customer_key` on lines whose customer now has a key. Other lines are unchanged."""
    keys_df = warehouse.read(CUSTOMER_KEYS).withColumnRenamed(
        "first_extract", "resolved_on"
    )
    unresolved_df = warehouse.read(STABLE_FACT, awaiting=["true"]).drop("customer_key")
    resolved_df = materialize(lookup(unresolved_df, keys_df, "customer_id", "inner"))
    keys_to_replace_df = resolved_df.select(
        "customer_id", lit(None).cast(BIGINT).alias("customer_key")
    )
    warehouse.publish(warehouse.rewrite(STABLE_FACT, keys_to_replace_df, resolved_df))


def get_late_customer_lines(warehouse: Warehouse) -> DataFrame:
    """Return the fact lines that arrived before their customer, whether resolved or not."""
    fact_df = warehouse.read(STABLE_FACT, "resolved_on")
    return fact_df.filter(
        expr(LATE_CUSTOMER_CONDITION) | isnotnull("resolved_on")
    ).select(
        "order_number",
        "customer_id",
        "order_date",
        "sales_amount",
        "customer_key",
        "resolved_on",
    )
