"""Streaming ingestion of extract lines into the bronze tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from smeltery.concurrency import run_concurrently
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.plans.bronze_load import read_line_statuses, sort_extract
from smeltery.schemas import BRONZE, REJECTED_LINES
from smeltery.scratch import materialize
from smeltery.sources.extracts import extracts_from_line_table, source_name
from smeltery.streaming.sink import warehouse_sink
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import TEXT, Table

# One row per file per micro-batch, even if the batch contained only the file's header.
RECEIVED_FILES = Table(
    "bronze", "received_files", {"file_name": TEXT, "source_name": TEXT}
)


def ingest_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append valid rows from a stream of numbered extract lines to bronze; quarantine the rest."""

    def draft_batch(batch_df: DataFrame) -> list[Draft]:
        extracts = extracts_from_line_table(materialize(batch_df))
        results = run_concurrently(
            warehouse.spark,
            [partial(sort_extract, warehouse, *item) for item in extracts.items()],
        )
        statuses_df = read_line_statuses(warehouse, results).withColumnRenamed(
            "position", "line_no"
        )
        files_df = statuses_df.select(*RECEIVED_FILES.columns).distinct()
        audit_drafts = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.write(
                    REJECTED_LINES, filter_not_null(statuses_df, "reason")
                ),
                lambda: warehouse.write(RECEIVED_FILES, files_df),
            ],
        )
        return [
            warehouse.appended(draft)
            for draft in [result.loaded for result in results] + audit_drafts
        ]

    return warehouse_sink(lines_df, warehouse, "bronze", draft_batch)


def summarize_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Count loaded and rejected rows per received file from the bronze and quarantine tables."""
    loaded_df = union_by_name(
        warehouse.read(table, "file_name").select(
            "file_name",
            lit(source_name(name)).alias("source_name"),
            lit(True).alias("loaded"),
        )
        for name, table in BRONZE.items()
    )
    return (
        union_by_name(
            [warehouse.read(RECEIVED_FILES), warehouse.read(REJECTED_LINES), loaded_df]
        )
        .groupBy(*RECEIVED_FILES.columns)
        .agg(
            count("loaded").alias("loaded_rows"), count("reason").alias("rejected_rows")
        )
    )
