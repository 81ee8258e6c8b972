"""Monthly totals per product, maintained incrementally from the rows that merges add and remove."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from smeltery.functions.amounts import total
from smeltery.functions.dates import truncate_to_month
from smeltery.functions.keys import match_key
from smeltery.operators.joins import lookup
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.schemas import SALES, SILVER
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import BIGINT, BOOLEAN, DATE, TEXT, Table

GRAIN_COLUMNS = {"order_month": DATE, "product_number": TEXT}
MEASURE_COLUMNS = dict.fromkeys(["line_count", "units", "revenue"], BIGINT)

MONTHLY_PRODUCTS = Table(
    "mart",
    "monthly_products",
    {**GRAIN_COLUMNS, **MEASURE_COLUMNS, "restated": BOOLEAN},
    folders={"month": "date_format(order_month, 'yyyy-MM')"},
    clustered_by=["order_month"],
)
# Change log of the totals since the mart was built. A total is restated unless its net change is 0.
RESTATEMENTS = Table(
    "mart", "monthly_product_restatements", {**GRAIN_COLUMNS, **MEASURE_COLUMNS}
)
# Metadata key for the id of the silver sales full load that the mart was built from.
BUILT_FROM_KEY = "mart_built_from"


def build_mart(warehouse: Warehouse) -> None:
    """Rebuild the mart from published silver sales. Later sales merges update it incrementally."""
    totals_df = _aggregate_measures(
        _to_signed_measures(warehouse.read(SILVER[SALES]), sign=1)
    )
    mart_draft = warehouse.write(
        MONTHLY_PRODUCTS, totals_df.withColumn("restated", lit(False))
    )
    load_id = warehouse.mark(SILVER[SALES].full_name)
    warehouse.publish(
        mart_draft, Draft(RESTATEMENTS, []), marks={BUILT_FROM_KEY: load_id}
    )


def ensure_mart(warehouse: Warehouse) -> None:
    """Build the mart if it is missing or a full load has since replaced silver sales."""
    is_stale = warehouse.mark(BUILT_FROM_KEY) != warehouse.mark(SILVER[SALES].full_name)
    if is_stale or not warehouse.has(MONTHLY_PRODUCTS):
        build_mart(warehouse)


def draft_restatement(
    warehouse: Warehouse, added_df: DataFrame, removed_df: DataFrame
) -> list[Draft]:
    """Return drafts that apply added and removed silver sales lines to the mart.

    Only changed totals are rewritten. The mart read is pruned to the affected month partitions,
    and no other order lines are read.
    """
    net_df = _aggregate_measures(
        union_by_name(
            [
                _to_signed_measures(added_df, sign=1),
                _to_signed_measures(removed_df, sign=-1),
            ]
        )
    )
    restatements_draft = warehouse.write(
        RESTATEMENTS, net_df.filter(" OR ".join(f"{m} != 0" for m in MEASURE_COLUMNS))
    )
    changes_df = warehouse.read_draft(restatements_draft)
    changed_keys_df = changes_df.select(*GRAIN_COLUMNS)
    months = (
        changes_df.select(expr(MONTHLY_PRODUCTS.folders["month"])).distinct().collect()
    )

    def filter_to_changed_keys(df: DataFrame) -> DataFrame:
        return lookup(
            df, changed_keys_df, changed_keys_df.columns, "left_semi", nulls_match=True
        )

    change_cols = {name: f"{name}_change" for name in MEASURE_COLUMNS}
    combined_df = union_by_name(
        [
            filter_to_changed_keys(
                warehouse.read(MONTHLY_PRODUCTS, month=[row[0] for row in months])
            ),
            filter_to_changed_keys(warehouse.read(RESTATEMENTS)).withColumnsRenamed(
                change_cols
            ),
            changes_df.withColumns(
                {change_col: col(name) for name, change_col in change_cols.items()}
            ),
        ]
    )
    is_restated = greatest(
        *(total(change_col) != 0 for change_col in change_cols.values())
    )
    totals_df = (
        combined_df.groupBy(*GRAIN_COLUMNS)
        .agg(
            *(total(name).alias(name) for name in MEASURE_COLUMNS),
            is_restated.alias("restated"),
        )
        .filter(col("line_count") > 0)
    )
    return [
        warehouse.rewrite(MONTHLY_PRODUCTS, changed_keys_df, totals_df),
        warehouse.appended(restatements_draft),
    ]


def _to_signed_measures(sales_df: DataFrame, sign: int) -> DataFrame:
    return filter_not_null(sales_df, "sls_order_dt").select(
        truncate_to_month("sls_order_dt").alias("order_month"),
        match_key("sls_prd_key").alias("product_number"),
        lit(sign).alias("line_count"),
        (col("sls_quantity").cast("bigint") * sign).alias("units"),
        (col("sls_sales") * sign).alias("revenue"),
    )


def _aggregate_measures(measures_df: DataFrame) -> DataFrame:
    return measures_df.groupBy(*GRAIN_COLUMNS).agg(
        *(total(name).alias(name) for name in MEASURE_COLUMNS)
    )
