"""Load CSV extracts into the bronze layer."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_distinct, count_if, lit

from smeltery.concurrency import run_concurrently
from smeltery.layers.bronze import (
    LOADED,
    REJECTED,
    number_rejected_lines,
    parse_lines,
    materialize_block_counts,
)
from smeltery.operators.rows import create_small_df
from smeltery.schemas import BRONZE, REJECTED_LINES
from smeltery.sources.extracts import Extracts, source_name
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import BIGINT, DATE, DOUBLE, TEXT

LINE_STATUS_SCHEMA = (
    "source_name string, file_name string, block bigint, position bigint, "
    "reason string, line_text string"
)
REPORT_COLUMNS = {
    "table_name": TEXT,
    "source_name": TEXT,
    "loaded_rows": BIGINT,
    "rejected_rows": BIGINT,
    "seconds": DOUBLE,
}


class TooManyRejects(ValueError):
    """Raised when an extract has more malformed lines than the load allows."""


@dataclass(frozen=True)
class ClassifiedExtract:
    """An extract whose lines were written to `folder`, partitioned by `verdict`."""

    folder: str
    loaded: Draft
    rejected_rows: int


def sort_extract(
    warehouse: Warehouse, table_name: str, lines: DataFrame
) -> ClassifiedExtract:
    """Parse and write an extract in one pass; its valid partition is the bronze table's draft."""
    table = BRONZE[table_name]
    version = warehouse.new_version()
    observation = Observation()
    folder = f"{warehouse.folder_of(table)}/{version}"
    status_counts = [
        count_if(col("verdict") == status).alias(status)
        for status in (LOADED, REJECTED)
    ]
    parsed_df = parse_lines(lines, table_name).withColumn(
        "extract_date", lit(None).cast(DATE)
    )
    parsed_df.observe(observation, *status_counts).write.parquet(
        folder, partitionBy="verdict"
    )
    row_count = observation.get[LOADED]
    draft = Draft(
        table, [f"{version}/verdict={LOADED}"] if row_count else [], {"rows": row_count}
    )
    return ClassifiedExtract(folder, draft, observation.get[REJECTED])


def read_line_statuses(
    warehouse: Warehouse, extracts: Iterable[ClassifiedExtract]
) -> DataFrame:
    """Read the position of every line in `extracts`, plus the reason and text of rejected lines."""
    reader = warehouse.spark.read.schema(LINE_STATUS_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*(extract.folder for extract in extracts))


@dataclass(frozen=True)
class BronzeResult:
    """The result of `load_bronze`: the `blocks` read, plus extracts and durations by table name."""

    blocks: DataFrame
    extracts: Mapping[str, ClassifiedExtract]
    seconds: Mapping[str, float]

    def report(self) -> DataFrame:
        """Return each table's file count, loaded and rejected row counts, and duration."""
        rows = [
            (
                name,
                source_name(name),
                extract.loaded.metrics["rows"],
                extract.rejected_rows,
                seconds,
            )
            for (name, extract), seconds in zip(
                self.extracts.items(), self.seconds.values()
            )
        ]
        file_counts = self.blocks.groupBy("source_name").agg(
            count_distinct("file_name").alias("file_count")
        )
        return (
            create_small_df(self.blocks.sparkSession, REPORT_COLUMNS, rows)
            .join(file_counts, "source_name", "left")
            .fillna({"file_count": 0})
            .select(
                "table_name", "file_count", "loaded_rows", "rejected_rows", "seconds"
            )
        )


def load_bronze(
    load: Load, extracts: Extracts, max_rejects: int | None = None
) -> BronzeResult:
    """Overwrite the bronze table for each of `extracts` and quarantine malformed lines.

    The bronze tables and the quarantine table are published atomically, so a batch is never
    partially loaded. An extract with more than `max_rejects` malformed lines fails the load.
    """
    warehouse = load.warehouse

    def load_table(name: str) -> tuple[ClassifiedExtract, float]:
        with load.step("bronze", name) as step:
            extract = sort_extract(warehouse, name, extracts[name])
            step.row_count = extract.loaded.metrics["rows"]
            if max_rejects is not None and extract.rejected_rows > max_rejects:
                raise TooManyRejects(
                    f"{name} has {extract.rejected_rows} malformed lines"
                )
        return extract, step.seconds

    with load.step("bronze"):
        warehouse.create(BRONZE.values())
        tasks = [partial(load_table, name) for name in extracts]
        results, durations = zip(*run_concurrently(warehouse.spark, tasks))

        is_reloaded = col("source_name").isin([source_name(name) for name in extracts])
        retained_rejects = warehouse.read(REJECTED_LINES).filter(~is_reloaded)
        line_statuses = read_line_statuses(warehouse, results)
        blocks = materialize_block_counts(line_statuses)
        rejects = number_rejected_lines(line_statuses, blocks).unionByName(
            retained_rejects
        )
        load.publish(
            *(result.loaded for result in results),
            warehouse.write(REJECTED_LINES, rejects),
        )
    return BronzeResult(
        blocks, dict(zip(extracts, results)), dict(zip(extracts, durations))
    )
