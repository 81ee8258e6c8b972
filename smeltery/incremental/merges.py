"""Merge daily extracts into the silver tables.

Each merge publishes atomically and writes only changed rows. Merges are idempotent and
order-independent: extracts can be applied individually, in a batch, out of order or repeatedly
with the same result. Rows with a null key cannot be merged and go to `quarantine.<table>`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from smeltery.concurrency import run_concurrently
from smeltery.functions.keys import version_group
from smeltery.incremental.deltas import get_rows_to_upsert
from smeltery.incremental.mart import MONTHLY_PRODUCTS, draft_restatement, ensure_mart
from smeltery.layers import silver
from smeltery.operators.joins import semi_join
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.operators.versions import latest_per_key
from smeltery.schemas import BRONZE, CUSTOMERS, NULL_KEY_ROWS, PRODUCTS, SALES, SILVER
from smeltery.scratch import materialize, short_lived_tables
from smeltery.warehouse.journal import Run
from smeltery.warehouse.store import Draft, Warehouse

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def _draft_customer_merge(warehouse: Warehouse, delta: DataFrame) -> list[Draft]:
    """Upsert customer records that are new or newer than the stored row, ignoring stale ones."""
    recency_cols = ["cst_create_date", "extract_date"]
    latest_df = latest_per_key(
        delta, ["cst_id"], [*recency_cols, *silver.CUSTOMER_ATTRIBUTES]
    )
    target_df = warehouse.read(SILVER[CUSTOMERS], "extract_date", "outcome")
    matched_df = semi_join(target_df, delta.select("cst_id")).select(
        "cst_id", struct(*recency_cols).alias("_stored_age"), "outcome"
    )
    is_new = isnull("_stored_age")
    # The outcome is relative to the last full load, so a customer added since stays "inserted".
    outcome = when(is_new, INSERTED).otherwise(coalesce("outcome", lit(UPDATED)))
    upserts_df = materialize(
        silver.clean_customer_fields(latest_df)
        .join(matched_df, "cst_id", "left")
        .filter(is_new | (struct(*recency_cols) > col("_stored_age")))
        .withColumn("outcome", outcome)
        .drop("_stored_age")
    )
    return [
        warehouse.rewrite(SILVER[CUSTOMERS], upserts_df.select("cst_id"), upserts_df)
    ]


def _draft_product_merge(warehouse: Warehouse, delta: DataFrame) -> list[Draft]:
    """Upsert product versions, then recompute the validity periods of the affected products.

    Versions are ordered by raw values that silver does not retain, so bronze is merged as well.
    """
    if warehouse.paths_of(SILVER[PRODUCTS]) and not warehouse.paths_of(
        BRONZE[PRODUCTS]
    ):
        raise LookupError(
            f"merging products needs their raw rows in {BRONZE[PRODUCTS].full_name}"
        )
    target_df = warehouse.read(BRONZE[PRODUCTS], "extract_date")
    upserts_df = materialize(get_rows_to_upsert(target_df, delta, "prd_id"))
    ids_df = upserts_df.select("prd_id")
    group_col = version_group("prd_key").alias("version_group")
    bronze_draft, affected_groups_df = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.rewrite(BRONZE[PRODUCTS], ids_df, upserts_df),
            lambda: materialize(
                union_by_name([upserts_df, semi_join(target_df, ids_df)]).select(
                    group_col
                )
            ),
        ],
    )
    versions_df = semi_join(
        warehouse.read_draft(bronze_draft, "extract_date").select("*", group_col),
        affected_groups_df,
    )
    return [
        bronze_draft,
        warehouse.rewrite(
            SILVER[PRODUCTS], affected_groups_df, silver.clean_products(versions_df)
        ),
    ]


def _draft_sales_merge(warehouse: Warehouse, delta: DataFrame) -> list[Draft]:
    """Insert new orders, fully replace re-sent ones, and update the monthly mart if it exists."""
    target_df = warehouse.read(SILVER[SALES], "extract_date")
    upserts_df = materialize(
        silver.clean_sales(get_rows_to_upsert(target_df, delta, "sls_ord_num"))
    )
    order_keys_df = upserts_df.select("sls_ord_num")
    tasks = [lambda: [warehouse.rewrite(SILVER[SALES], order_keys_df, upserts_df)]]
    if warehouse.has(MONTHLY_PRODUCTS):
        ensure_mart(warehouse)
        tasks.append(
            lambda: draft_restatement(
                warehouse, upserts_df, semi_join(target_df, order_keys_df)
            )
        )
    return [
        draft for drafts in run_concurrently(warehouse.spark, tasks) for draft in drafts
    ]


# Merge key and merge function for each table that has daily extracts.
MERGE_SPECS = {
    CUSTOMERS: ("cst_id", _draft_customer_merge),
    PRODUCTS: ("prd_id", _draft_product_merge),
    SALES: ("sls_ord_num", _draft_sales_merge),
}


def merge_delta(warehouse: Warehouse, table_name: str, delta: DataFrame) -> None:
    """Merge `delta` (raw rows with an `extract_date`) into one of the tables in `MERGE_SPECS`."""
    (key, draft_merge), quarantine_table = (
        MERGE_SPECS[table_name],
        NULL_KEY_ROWS[table_name],
    )
    null_key_df = delta.filter(isnull(key))
    with Run(warehouse).step("merge", table_name), short_lived_tables():
        merge_drafts, quarantine_draft = run_concurrently(
            warehouse.spark,
            [
                lambda: draft_merge(warehouse, filter_not_null(delta, key)),
                lambda: warehouse.rewrite(
                    quarantine_table, null_key_df.select("extract_date"), null_key_df
                ),
            ],
        )
        warehouse.publish(*merge_drafts, quarantine_draft)
