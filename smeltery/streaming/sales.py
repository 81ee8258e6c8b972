"""Maintain the sales fact, daily totals and data quality counts from streamed raw order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    quarter,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from smeltery.functions.dates import day_from_code
from smeltery.layers.gold import build_sales_fact
from smeltery.layers.silver import SALES_DATE_COLUMNS, clean_sales, get_sales_rules
from smeltery.operators.joins import flag_missing, lookup
from smeltery.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    SALES,
    SOURCE_COLUMNS,
)
from smeltery.scratch import materialize_with_metrics
from smeltery.streaming.sink import draft_incremented_counters, warehouse_sink
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import BIGINT, DATE, INT, Table

DAILY_REVENUE = Table(
    "mart",
    "daily_revenue",
    {"order_date": DATE, "line_count": BIGINT, "units": BIGINT, "revenue": BIGINT},
)
# Distinct raw lines already counted in `DAILY_REVENUE`. Lines with no order date go in quarter 0.
COUNTED_LINES = Table(
    "mart",
    "daily_revenue_lines",
    {**SOURCE_COLUMNS[SALES], "order_quarter": INT},
    folders={"quarter": "order_quarter"},
)

FAULT_COLUMNS = [
    "bad_date_lines",
    "repaired_lines",
    "unknown_customer_lines",
    "late_lines",
]
EXTRACT_QUALITY = Table(
    "quality",
    "sales_extracts",
    {
        "extract_date": DATE,
        "line_count": BIGINT,
        **dict.fromkeys(FAULT_COLUMNS, BIGINT),
    },
)


def append_to_fact(lines_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Clean order lines, look up their published dimension keys and append to the fact table."""

    def draft_batch(batch_df: DataFrame) -> list[Draft]:
        fact_df = build_sales_fact(
            clean_sales(batch_df), *warehouse.read_together(DIM_CUSTOMER, DIM_PRODUCT)
        )
        return [warehouse.appended(warehouse.write(FACT_SALES, fact_df))]

    return warehouse_sink(lines_df, warehouse, "fact_sales", draft_batch)


def aggregate_daily_revenue(
    lines_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update `DAILY_REVENUE`, deduplicating lines across all batches.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict state. Counted lines
    are stored in a table instead, and each batch reads only the quarter partitions it touches.
    """
    order_date = day_from_code(col("sls_order_dt"))
    lines_df = lines_df.withColumn(
        "order_quarter", zeroifnull(year(order_date) * 10 + quarter(order_date))
    )

    def draft_batch(batch_df: DataFrame) -> list[Draft]:
        new_lines_draft = warehouse.write(
            COUNTED_LINES, filter_new_lines(warehouse, batch_df)
        )
        increments_df = clean_sales(warehouse.read_draft(new_lines_draft)).select(
            col("sls_order_dt").alias("order_date"),
            lit(1).alias("line_count"),
            col("sls_quantity").alias("units"),
            col("sls_sales").alias("revenue"),
        )
        totals_draft = draft_incremented_counters(
            warehouse, DAILY_REVENUE, "order_date", increments_df
        )
        return [warehouse.appended(new_lines_draft), totals_draft]

    return warehouse_sink(lines_df, warehouse, "daily_revenue", draft_batch)


def filter_new_lines(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Return the distinct lines of `batch_df` that are not yet in `COUNTED_LINES`.

    The history is semi-joined to the batch first. If the batch is small enough to broadcast, the
    matching quarter partitions are only scanned, never shuffled.
    """
    distinct_df = batch_df.select(*COUNTED_LINES.columns).distinct()
    if not warehouse.paths_of(COUNTED_LINES):
        return distinct_df
    lines_df, metrics = materialize_with_metrics(
        distinct_df, quarters=collect_set("order_quarter")
    )
    history_df = warehouse.read(COUNTED_LINES, quarter=metrics["quarters"])
    duplicates_df = lookup(
        history_df, lines_df, lines_df.columns, "left_semi", nulls_match=True
    )
    return lookup(
        lines_df, duplicates_df, lines_df.columns, "left_anti", nulls_match=True
    )


def monitor_extracts(
    delta_df: DataFrame,
    customers_df: DataFrame,
    warehouse: Warehouse,
    late_after_days: int = 7,
) -> DataStreamWriter:
    """Count lines per daily extract that are invalid, late or unmatched in `customers_df`."""
    cleaning_rules = get_sales_rules()
    quality_flags = {
        "bad_date_lines": greatest(
            *(cleaning_rules[name].isNull() for name in SALES_DATE_COLUMNS)
        ),
        "repaired_lines": greatest(
            *(
                ~cleaning_rules[name].eqNullSafe(col(name))
                for name in ("sls_sales", "sls_price")
            )
        ),
        "late_lines": datediff("extract_date", cleaning_rules["sls_order_dt"])
        > late_after_days,
    }
    customer_ids = customers_df.select(col("cst_id").alias("sls_cust_id"))

    def draft_batch(batch_df: DataFrame) -> list[Draft]:
        # Pre-aggregate to one row per customer per day so high-volume accounts don't skew the join.
        per_customer_df = batch_df.groupBy("extract_date", "sls_cust_id").agg(
            count("*").alias("line_count"),
            *(count_if(name).alias(name) for name in quality_flags)
        )
        increments_df = flag_missing(
            per_customer_df, customer_ids, "unknown"
        ).withColumn("unknown_customer_lines", when(col("unknown"), col("line_count")))
        increments_df = increments_df.select(*EXTRACT_QUALITY.columns)
        return [
            draft_incremented_counters(
                warehouse, EXTRACT_QUALITY, "extract_date", increments_df
            )
        ]

    flagged_df = delta_df.withColumns(quality_flags).select(
        "extract_date", "sls_cust_id", *quality_flags
    )
    return warehouse_sink(flagged_df, warehouse, "extract_quality", draft_batch)
