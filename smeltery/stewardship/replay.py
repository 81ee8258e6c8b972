"""Load corrected versions of quarantined extract lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from smeltery.concurrency import run_concurrently
from smeltery.layers.bronze import LOADED, REJECTED, parse_lines
from smeltery.operators.joins import anti_join, lookup
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.schemas import BRONZE, REJECTED_LINES, SOURCE_COLUMNS
from smeltery.scratch import materialize, materialize_with_metrics, short_lived_tables
from smeltery.sources.extracts import extracts_from_line_table, source_name
from smeltery.warehouse.inventory import count_table_rows
from smeltery.warehouse.journal import Run
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import BIGINT, TEXT, Table

DISCARDED = "discarded"
QUARANTINED = "quarantined"
LINE_KEY = ["file_name", "line_no"]

# One row per quarantined line with corrections: the correction that released it, else the latest.
REPLAYED_LINES = Table(
    "quarantine",
    "replayed_lines",
    {
        "file_name": TEXT,
        "line_no": BIGINT,
        "source_name": TEXT,
        "status": TEXT,
        "correction_id": BIGINT,
        "reason": TEXT,
        "loaded_row": TEXT,
    },
    tracking={"load_id": TEXT},
)


def replay_corrections(warehouse: Warehouse, corrections_df: DataFrame) -> None:
    """Release each quarantined line using its first correction that passes load validation.

    The corrected row is appended to the line's bronze table; an empty correction discards the line.
    Bronze and quarantine tables are updated atomically. Corrections for lines not in quarantine are
    ignored, so they can be replayed in batches by ascending ID, all at once, or repeatedly.
    """
    with Run(warehouse).step("replay", REJECTED_LINES.name), short_lived_tables():
        quarantined_df = warehouse.read(REJECTED_LINES).select(*LINE_KEY, "source_name")
        candidates_df = materialize(
            lookup(
                filter_not_null(corrections_df, "line_text"),
                quarantined_df,
                LINE_KEY,
                "inner",
            )
        )
        replayed_df = _read_replayed_lines(warehouse).select(
            *LINE_KEY, col("correction_id").alias("seen_through")
        )
        already_processed = (col("status") == QUARANTINED) & expr(
            "correction_id <= seen_through"
        )
        outcomes_df, metrics = materialize_with_metrics(
            lookup(
                _select_corrections(candidates_df),
                replayed_df,
                LINE_KEY,
                "left_anti",
                already_processed,
            ),
            sources=collect_set(when(col("status") == LOADED, col("source_name"))),
        )

        def append_to_bronze(name: str) -> Draft:
            should_append = (col("status") == LOADED) & (
                col("source_name") == source_name(name)
            )
            return warehouse.appended(
                warehouse.write(BRONZE[name], outcomes_df.filter(should_append))
            )

        released_keys = outcomes_df.filter(col("status") != QUARANTINED).select(
            *LINE_KEY
        )
        empty_df = warehouse.read_draft(Draft(REJECTED_LINES, []))
        entries_df = outcomes_df.withColumn("load_id", lit(_get_load_id(warehouse)))
        tasks = [
            partial(append_to_bronze, name)
            for name in BRONZE
            if source_name(name) in metrics["sources"]
        ]
        tasks.append(lambda: warehouse.rewrite(REJECTED_LINES, released_keys, empty_df))
        tasks.append(
            lambda: warehouse.rewrite(
                REPLAYED_LINES, outcomes_df.select(*LINE_KEY), entries_df
            )
        )
        warehouse.publish(*run_concurrently(warehouse.spark, tasks))


def get_quarantine_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the status of each line the last load rejected, with its bronze table's row count."""
    replayed_df = _read_replayed_lines(warehouse)
    uncorrected_df = anti_join(
        warehouse.read(REJECTED_LINES), replayed_df.select(*LINE_KEY)
    )
    outcomes_df = union_by_name(
        [
            replayed_df,
            uncorrected_df.drop("line_text").withColumn("status", lit(QUARANTINED)),
        ]
    )
    row_counts = (
        count_table_rows(warehouse, list(BRONZE.values()))
        .selectExpr("table_name AS source_name", "row_count AS bronze_rows")
        .replace({name: source_name(name) for name in BRONZE})
    )
    return lookup(outcomes_df, row_counts, "source_name")


def _get_load_id(warehouse: Warehouse) -> str:
    return warehouse.mark(REJECTED_LINES.full_name) or ""


def _read_replayed_lines(warehouse: Warehouse) -> DataFrame:
    """Read replay entries for the current load only, since line numbers repeat across loads."""
    entries_df = warehouse.read(REPLAYED_LINES, "load_id")
    return entries_df.filter(col("load_id") == _get_load_id(warehouse)).drop("load_id")


def _select_corrections(candidates_df: DataFrame) -> DataFrame:
    """Return each line's first valid correction, or else its latest, parsed and with a `status`."""
    parsed_dfs = []
    for name, lines_df in extracts_from_line_table(
        candidates_df, "line_no", "correction_id"
    ).items():
        values = [
            coalesce(col(column).cast("string"), lit(""))
            for column in SOURCE_COLUMNS[name]
        ]
        loaded_row = when(col("verdict") == LOADED, concat_ws(",", *values))
        parsed_df = parse_lines(lines_df, name, "line_no", "correction_id")
        parsed_dfs.append(parsed_df.withColumn("loaded_row", loaded_row))
    df = union_by_name(parsed_dfs)
    is_rejected = col("verdict") == REJECTED
    correction_id = col("correction_id")
    sort_key = struct(
        is_rejected,
        when(is_rejected, bitwise_not(correction_id)).otherwise(correction_id),
    )
    released_status = when(col("verdict") == LOADED, LOADED).otherwise(DISCARDED)
    return (
        df.groupBy(*LINE_KEY)
        .agg(min_by(struct(*df.drop(*LINE_KEY).columns), sort_key).alias("chosen"))
        .select(*LINE_KEY, "chosen.*")
        .withColumn("status", when(is_rejected, QUARANTINED).otherwise(released_status))
    )
