"""Helpers for creating, unioning and filtering DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from smeltery.warehouse.table import to_struct_type


def create_small_df(
    spark: SparkSession, columns: Mapping[str, DataType], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few `rows` held on the driver, such as a job's report.

    The rows are converted through Arrow, so reading them does not start a Python worker.
    """
    schema = to_struct_type(columns)
    if records := [dict(zip(columns, row, strict=True)) for row in rows]:
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )
    null_exprs = [
        f"CAST(NULL AS {dtype.simpleString()}) AS `{name}`"
        for name, dtype in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(reduce(operator.and_, map(isnotnull, columns)))
