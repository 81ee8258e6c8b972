"""Bronze layer: parse CSV lines into typed rows or reject them with a reason. No cleaning is done.

The extracts are unquoted, so every comma is a delimiter, and quotes and spaces are literal data.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    raise_error,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType

from smeltery.operators.joins import lookup
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.schemas import REJECTED_LINES, SOURCE_COLUMNS
from smeltery.scratch import materialize
from smeltery.sources.extracts import WHOLE_FILE, source_name
from smeltery.warehouse.table import BIGINT, DATE, INT, TIMESTAMP_NTZ, TEXT

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

SEPARATOR = ","
MAX_TEXT_LENGTH = 50

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# Required format for each data type. The cast then validates numeric ranges and calendar dates.
TYPE_PATTERNS = {
    INT: r"-?\d+",
    BIGINT: r"-?\d+",
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}
WRONG_FIELD_COUNT = "field_count"
# Reject reason for an invalid field of each data type. The first matching reason is used.
REJECT_REASONS = {
    "bad_integer": (INT, BIGINT),
    "bad_date": (DATE, TIMESTAMP_NTZ),
    "too_long": (TEXT,),
}

_BLOCK_KEY = ("source_name", "file_name", "block")


def parse_lines(
    lines_df: DataFrame, table_name: str, *passthrough_columns: str
) -> DataFrame:
    """Parse each line of an extract and validate it against the table's schema.

    Returns one row per line, with its source location, `verdict` and `passthrough_columns`. Loaded
    lines have the typed columns; rejected lines have `position`, `reason` and `line_text`; headers
    and empty lines are marked as skipped.
    """
    schema = SOURCE_COLUMNS[table_name]
    is_rejected = col("reason").isNotNull()
    fields = _get_field_columns(schema)
    status = (
        when(is_rejected, REJECTED).when(col("_has_data"), LOADED).otherwise(SKIPPED)
    )
    reason = _get_reject_reason(schema, {name: col(name) for name in schema})
    return (
        _split_fields(lines_df)
        .withColumns(
            {name: _cast_field(fields[name], dtype) for name, dtype in schema.items()}
        )
        .withColumn("reason", when(col("_has_data"), reason))
        .select(
            status.alias("verdict"),
            lit(source_name(table_name)).alias("source_name"),
            "file_name",
            "block",
            when(is_rejected | (col("position") == 1), col("position")).alias(
                "position"
            ),
            "reason",
            when(is_rejected, col("line_text")).alias("line_text"),
            *schema,
            *passthrough_columns,
        )
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Strip the trailing CR from each line and add the `_fields` array and `_has_data` flag."""
    text = col("line_text")
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return (
        lines_df.withColumn("line_text", without_cr)
        # Use a generator so that a pushed-down filter cannot re-evaluate the split for every field.
        .withColumn("_fields", explode(array(split(text, SEPARATOR)))).withColumn(
            "_has_data", ~col("is_header") & (text != "")
        )
    )


def _get_field_columns(schema: Mapping[str, DataType]) -> dict[str, Column]:
    return {name: get("_fields", index) for index, name in enumerate(schema)}


def _cast_field(field: Column, dtype: DataType) -> Column:
    """Cast a field to `dtype`, returning null if it is empty or invalid."""
    if dtype == TEXT:
        return when(length(field).between(1, MAX_TEXT_LENGTH), field)
    return when(field.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z"), field.try_cast(dtype))


def _get_reject_reason(
    schema: Mapping[str, DataType], values: Mapping[str, Column]
) -> Column:
    """Return the reject reason for a line given its typed `values`, or null if it is valid."""
    fields = _get_field_columns(schema)
    reason = when(size("_fields") != len(schema), WRONG_FIELD_COUNT)
    for label, dtypes in REJECT_REASONS.items():
        invalid_conditions = [
            values[name].isNull() & (fields[name] != "")
            for name, dtype in schema.items()
            if dtype in dtypes
        ]
        if invalid_conditions:
            reason = reason.when(reduce(operator.or_, invalid_conditions), label)
    return reason


def materialize_block_counts(parsed_df: DataFrame) -> DataFrame:
    """Materialize a small table with the `line_count` of each input block in `parsed_df`.

    Fails if a block has no line at position 1. That means it shared a task with another block, so
    headers may have been parsed as data. This happens when the DataFrame is executed in a different
    session from the one that created it.
    """
    is_valid_block = (count_if(col("position") == 1) > 0) | (col("block") == WHOLE_FILE)
    error_message = concat("file_name", lit(" was not read in a task of its own"))
    line_count = when(is_valid_block, count("*")).otherwise(raise_error(error_message))
    return materialize(
        parsed_df.groupBy(*_BLOCK_KEY).agg(line_count.alias("line_count"))
    )


def number_rejected_lines(
    parsed_df: DataFrame, block_counts_df: DataFrame
) -> DataFrame:
    """Return rejected lines with their file line numbers, using `materialize_block_counts` output."""
    file_window = Window.partitionBy("source_name", "file_name").orderBy("block")
    line_offset = F.sum("line_count").over(file_window) - col("line_count")
    offsets_df = block_counts_df.select(*_BLOCK_KEY, line_offset.alias("before"))
    return (
        lookup(filter_not_null(parsed_df, "reason"), offsets_df, _BLOCK_KEY, "inner")
        .withColumn("line_no", col("before") + col("position"))
        .select(*REJECTED_LINES.columns)
    )


def summarize_invalid_fields(rejects_df: DataFrame) -> DataFrame:
    """Count the invalid values in rejected lines per source and column, with one example each."""
    source_dfs = []
    for name, schema in SOURCE_COLUMNS.items():
        field_checks = []
        for index, (column, dtype) in enumerate(schema.items()):
            field = get("_fields", index)
            invalid_value = when(
                (field != "") & _cast_field(field, dtype).isNull(), field
            )
            field_checks.append(
                struct(lit(column).alias("column_name"), invalid_value.alias("fault"))
            )
        source_dfs.append(
            rejects_df.filter(col("source_name") == source_name(name))
            .filter(col("reason") != WRONG_FIELD_COUNT)
            .withColumn("_fields", split("line_text", SEPARATOR))
            .select("source_name", inline(array(*field_checks)))
        )
    return (
        union_by_name(source_dfs)
        .filter(isnotnull("fault"))
        .groupBy("source_name", "column_name")
        .agg(count("*").alias("line_count"), F.min("fault").alias("example"))
    )


def find_line_table_rejects(lines_df: DataFrame) -> DataFrame:
    """Return the lines a load would reject, for input delivered as a table of raw lines."""
    reasons = []
    for table_name, schema in SOURCE_COLUMNS.items():
        values = {
            name: _cast_field(field, schema[name])
            for name, field in _get_field_columns(schema).items()
        }
        matches_source = col("source_name") == source_name(table_name)
        reasons.append(when(matches_source, _get_reject_reason(schema, values)))
    # Filtering on the reason would validate each rejected line twice; a generator does it once.
    reason = explode(array_compact(array(coalesce(*reasons))))
    return (
        _split_fields(lines_df.withColumn("is_header", col("line_no") == 1))
        .filter("_has_data")
        .withColumn("reason", reason)
        .select(*REJECTED_LINES.columns)
    )
