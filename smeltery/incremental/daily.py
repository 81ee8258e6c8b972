"""Daily load that merges one day's CSV extracts into an already loaded warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from smeltery.concurrency import run_concurrently
from smeltery.incremental.merges import MERGE_SPECS, merge_delta
from smeltery.layers.bronze import (
    LOADED,
    number_rejected_lines,
    parse_lines,
    materialize_block_counts,
)
from smeltery.operators.rows import create_small_df, union_by_name
from smeltery.schemas import REJECTED_LINES, SOURCE_COLUMNS
from smeltery.scratch import materialize, short_lived_tables
from smeltery.sources.extracts import Extracts
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.table import DATE, Table

REJECTED_DAILY_LINES = Table(
    "quarantine",
    "daily_extract_lines",
    {**REJECTED_LINES.columns, "extract_date": DATE},
)


def merge_extracts(
    warehouse: Warehouse, extracts: Extracts, extract_date: date
) -> None:
    """Merge one day's customer, product and sales files. Rerunning a day is idempotent."""

    def merge_table(table_name: str) -> DataFrame:
        parsed_df = materialize(parse_lines(extracts[table_name], table_name))
        valid_df = parsed_df.filter(col("verdict") == LOADED).select(
            *SOURCE_COLUMNS[table_name]
        )
        # Counting the blocks validates header detection, so it must run before the merge.
        rejected_df = number_rejected_lines(
            parsed_df, materialize_block_counts(parsed_df)
        )
        merge_delta(
            warehouse,
            table_name,
            valid_df.withColumn("extract_date", lit(extract_date)),
        )
        return rejected_df.withColumn("extract_date", lit(extract_date))

    with short_lived_tables():
        rejected_dfs = run_concurrently(
            warehouse.spark, [partial(merge_table, name) for name in MERGE_SPECS]
        )
        extract_date_df = create_small_df(
            warehouse.spark, {"extract_date": DATE}, [(extract_date,)]
        )
        warehouse.publish(
            warehouse.rewrite(
                REJECTED_DAILY_LINES, extract_date_df, union_by_name(rejected_dfs)
            )
        )
