"""Incrementally apply silver merges to the published star schema, preserving surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros

from smeltery.concurrency import run_concurrently
from smeltery.incremental.dimensions import (
    DIMENSIONS,
    DimensionSync,
    draft_dimension_syncs,
)
from smeltery.incremental.merges import INSERTED
from smeltery.layers.gold import build_sales_fact
from smeltery.operators.joins import semi_join, lookup
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.operators.sieve import bloom_semi_join
from smeltery.schemas import FACT_SALES, SALES, SILVER
from smeltery.scratch import materialize, materialize_with_metrics, short_lived_tables
from smeltery.warehouse.journal import Run
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.table import Table

# Silver lines of orders with a null surrogate key in the fact table. Late-arriving customers and
# products are matched against this table to avoid scanning all sales.
PENDING_ORDERS = Table("gold", "waiting_orders", SILVER[SALES].columns)
# ID of the full load that the pending orders table was built from.
PENDING_SINCE_KEY = "waiting_orders_since"
# Watermark: load time, in microseconds, of the latest merged order line applied to the fact table.
STAR_WATERMARK_KEY = "star_carried_through"


def update_star(warehouse: Warehouse) -> None:
    """Update the star schema to match a full load of silver, preserving existing surrogate keys.

    Existing customers and products are updated and new ones are assigned new keys. Fact rows are
    rewritten only for merged orders and for pending orders that reference a new dimension member.
    All sales are scanned only if an existing member has gained or lost a row, since that changes
    the join fan-out of its order lines.
    """
    with Run(warehouse).step("merge", FACT_SALES.name), short_lived_tables():
        watermark = warehouse.mark(STAR_WATERMARK_KEY) or 0
        syncs, (merged_df, metrics), _ = run_concurrently(
            warehouse.spark,
            [
                lambda: draft_dimension_syncs(warehouse),
                lambda: _read_lines_since_watermark(warehouse, watermark),
                lambda: _init_pending_orders(warehouse),
            ],
        )
        lines_df = materialize(
            merged_df.unionByName(
                _exclude_orders(_get_lines_to_rekey(warehouse, syncs), merged_df)
            )
        )
        dimensions = [warehouse.read_draft(sync.drafts[0]) for sync in syncs]
        fact_df = materialize(build_sales_fact(lines_df, *dimensions))
        orders_df = lines_df.select("sls_ord_num")
        drafts = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.rewrite(
                    FACT_SALES, orders_df.toDF("order_number"), fact_df
                ),
                lambda: warehouse.rewrite(
                    PENDING_ORDERS,
                    orders_df,
                    _within(lines_df, _get_orders_missing_keys(fact_df)),
                ),
            ],
        )
        drafts += [draft for sync in syncs for draft in sync.drafts]
        warehouse.publish(
            *drafts, marks={STAR_WATERMARK_KEY: metrics["latest"] or watermark}
        )


def _read_lines_since_watermark(
    warehouse: Warehouse, watermark: int
) -> tuple[DataFrame, dict]:
    """Return order lines merged after `watermark`, and metrics holding their latest load time.

    The filters are pushed down to the scan, which skips all other files.
    """
    sales_df = warehouse.read(SILVER[SALES], "extract_date", "dwh_create_date")
    is_recent = col("dwh_create_date") > timestamp_micros(lit(watermark))
    lines_df, metrics = materialize_with_metrics(
        filter_not_null(sales_df, "extract_date").filter(is_recent),
        latest=unix_micros(F.max("dwh_create_date")),
    )
    return lines_df.select(*SILVER[SALES].columns), metrics


def _init_pending_orders(warehouse: Warehouse) -> None:
    """Populate `PENDING_ORDERS` once after each full load."""
    load_id = warehouse.mark(FACT_SALES.full_name)
    if (
        not warehouse.has(PENDING_ORDERS)
        or warehouse.mark(PENDING_SINCE_KEY) != load_id
    ):
        sales_df, fact_df = warehouse.read_together(SILVER[SALES], FACT_SALES)
        draft = warehouse.write(
            PENDING_ORDERS, _within(sales_df, _get_orders_missing_keys(fact_df))
        )
        warehouse.publish(draft, marks={PENDING_SINCE_KEY: load_id})


def _get_lines_to_rekey(
    warehouse: Warehouse, syncs: Sequence[DimensionSync]
) -> DataFrame:
    def filter_affected_orders(lines_df: DataFrame, change_filter: Column) -> DataFrame:
        affected_orders_df = union_by_name(
            semi_join(
                lines_df.select(
                    "sls_ord_num", dimension.member_of_sale().alias("member")
                ),
                sync.changes.filter(change_filter).select("member"),
            ).drop("member")
            for dimension, sync in zip(DIMENSIONS, syncs)
        )
        return _within(lines_df, affected_orders_df)

    resolved_df = filter_affected_orders(
        warehouse.read(PENDING_ORDERS), col("outcome") == INSERTED
    )
    if not any(sync.reshaped for sync in syncs):
        return resolved_df
    fanout_changed_df = materialize(
        filter_affected_orders(warehouse.read(SILVER[SALES]), col("reshaped"))
    )
    return fanout_changed_df.unionByName(
        _exclude_orders(resolved_df, fanout_changed_df)
    )


def _get_orders_missing_keys(fact_df: DataFrame) -> DataFrame:
    unmatched_df = fact_df.filter(isnull("customer_key") | isnull("product_key"))
    return unmatched_df.select(col("order_number").alias("sls_ord_num"))


def _within(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Semi-join `lines_df` to `orders_df`, materializing the join keys so Spark knows their size."""
    order_numbers_df = materialize(orders_df.select("sls_ord_num").distinct())
    return bloom_semi_join(lines_df, order_numbers_df, ["sls_ord_num"])


def _exclude_orders(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    order_numbers_df = orders_df.select("sls_ord_num").distinct()
    return lookup(
        lines_df, order_numbers_df, "sls_ord_num", "left_anti", nulls_match=True
    )
