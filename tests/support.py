"""Helpers shared by the tests."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery.operators.rows import create_small_df
from smeltery.sources.snapshot import SNAPSHOT_COLUMNS
from smeltery.specs import render_spec_sql
from smeltery.warehouse.table import to_struct_type

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the given snapshot table."""
    return create_small_df(spark, SNAPSHOT_COLUMNS[table_name], rows)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write `rows` to a single Parquet file with the schema of the given snapshot table."""
    columns = SNAPSHOT_COLUMNS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(to_struct_type(columns))), path
    )


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a snapshot and return its path. Tables missing from `tables` are written empty."""
    for table_name in SNAPSHOT_COLUMNS:
        write_rows(
            snapshot_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(snapshot_dir)


def run_sql(sql: str, snapshot_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` on a snapshot in DuckDB and return the result's schema and rows."""
    with duckdb.connect() as conn:
        for name in SNAPSHOT_COLUMNS:
            path = Path(snapshot_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        schema = conn.execute(f"DESCRIBE {sql}").fetchall()
        rows = conn.execute(sql).fetchall()
    return [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema
    ], rows


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, with a small relative tolerance for floats."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-12) if both_floats else left == right
        )

    extra = sorted((actual - expected).elements(), key=non_float_key)
    missing = sorted((expected - actual).elements(), key=non_float_key)
    rows_match = len(extra) == len(missing) and all(
        all(map(is_close, *pair)) for pair in zip(extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected: {extra[:5]}; {len(missing)} missing: {missing[:5]}"


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot_dir: str) -> None:
    columns, rows = run_sql(sql, snapshot_dir)
    assert result_df.dtypes == columns
    assert_same_rows(result_df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def count_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_written(node.plan())
        child_total = sum(
            count_written(children.apply(index)) for index in range(children.size())
        )
        if node_type == "ShuffleExchangeExec":
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan())


def write_csv_files(output_dir: Path, lines: Iterable[Sequence]) -> str:
    """Write CSV files from (file name, source name, line number, text) rows."""
    for file_name, rows in groupby(sorted(lines), key=lambda row: row[0]):
        path = output_dir / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{row[3]}\n" for row in rows).encode())
    return str(output_dir)


def get_expected_rows(spec_name: str, snapshot_dir: str) -> list[tuple]:
    """Run the named SQL spec on a snapshot and return its rows."""
    return run_sql(render_spec_sql(spec_name), snapshot_dir)[1]
