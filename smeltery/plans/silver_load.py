"""Load the silver layer from bronze."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from smeltery.concurrency import run_concurrently
from smeltery.layers.silver import clean_sales_with_raw_line, clean_sources
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.schemas import SALES, SILVER, SOURCE_COLUMNS, SourceTables
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import Table

log = logging.getLogger(__name__)

IMPOSSIBLE_DATES = Table("quality", "impossible_date_lines", SOURCE_COLUMNS[SALES])


class ImpossibleDates(ValueError):
    """Raised in strict mode when order lines have date codes that are not valid calendar dates."""


@dataclass(frozen=True)
class SilverResult:
    """Result of `load_silver`: the published draft and duration in seconds, keyed by table name."""

    bronze: SourceTables
    tables: Mapping[str, tuple[Draft, float]]

    def report(self) -> DataFrame:
        """Return input and output row counts, remaining null count and duration for each table."""
        return union_by_name(
            self.bronze[name].agg(
                lit(name).alias("table_name"),
                F.count("*").alias("rows_in"),
                lit(draft.metrics["rows"]).cast("bigint").alias("rows_out"),
                lit(draft.metrics["null_cells"]).cast("bigint").alias("null_cells"),
                lit(seconds).alias("seconds"),
            )
            for name, (draft, seconds) in self.tables.items()
        )


def load_silver(
    load: Load,
    bronze: SourceTables,
    table_names: Iterable[str] = SILVER,
    strict_dates: bool = False,
) -> SilverResult:
    """Overwrite the given silver tables concurrently, publishing each as soon as it completes.

    An invalid calendar date, such as 20230229, is loaded as null and its order line is recorded in
    `IMPOSSIBLE_DATES`. With `strict_dates`, such a line fails the sales table load instead.
    """
    warehouse, silver, table_names = (
        load.warehouse,
        clean_sources(bronze, load.load_date),
        list(table_names),
    )

    def load_table(name: str) -> tuple[Draft, float]:
        with load.step("silver", name) as step:
            if name == SALES:
                draft, invalid_dates_draft = _draft_sales(warehouse, bronze.sales)
                _report_impossible_dates(
                    invalid_dates_draft.metrics["rows"], strict_dates
                )
                load.publish(draft, invalid_dates_draft)
            else:
                draft = warehouse.write(
                    SILVER[name], silver[name], null_cells=_count_null_cells(name)
                )
                load.publish(draft)
            step.row_count = draft.metrics["rows"]
        return draft, step.seconds

    with load.step("silver"):
        warehouse.create(SILVER.values())
        results = run_concurrently(
            warehouse.spark, [partial(load_table, name) for name in table_names]
        )
    return SilverResult(bronze, dict(zip(table_names, results)))


def _count_null_cells(table_name: str) -> Column:
    return expr(
        " + ".join(
            f"count_if({column} IS NULL)" for column in SILVER[table_name].columns
        )
    )


def _draft_sales(warehouse: Warehouse, raw_sales: DataFrame) -> tuple[Draft, Draft]:
    """Write drafts of silver sales and `IMPOSSIBLE_DATES` in a single pass over the raw sales.

    The sales files include an extra column that holds the raw line if it has an impossible date
    and is null otherwise. It adds little storage, and `IMPOSSIBLE_DATES` reads only that column.
    """
    table = SILVER[SALES]
    raw_line_col = "impossible_line"
    extended_table = replace(
        table, tracking={**table.tracking, raw_line_col: IMPOSSIBLE_DATES.schema}
    )
    cleaned_df = clean_sales_with_raw_line(raw_sales, raw_line_col)
    draft = warehouse.write(
        extended_table, cleaned_df, null_cells=_count_null_cells(SALES)
    )
    invalid_df = filter_not_null(
        warehouse.read_draft(draft, raw_line_col), raw_line_col
    ).select(f"{raw_line_col}.*")
    return replace(draft, table=table), warehouse.write(IMPOSSIBLE_DATES, invalid_df)


def _report_impossible_dates(count: int, strict: bool) -> None:
    if count:
        message = f"{count} order lines have a date code that names no day"
        if strict:
            raise ImpossibleDates(message)
        log.info("%s; see %s", message, IMPOSSIBLE_DATES.full_name)
