"""Global row numbers and running totals, without moving all rows to a single partition.

An unpartitioned window would compute the same result on a single core. Here the table is
range-partitioned and sorted, each partition is numbered independently, and only the per-partition
totals are collected to compute each partition's starting offset.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from smeltery.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def row_number_in_partition() -> Column:
    """Return the 1-based position of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1


def number_rows(
    df: DataFrame, output_col: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers by `order`, starting at `after` + 1."""
    sorted_df = _range_partition_and_sort(df, order)
    (row_offsets,) = _compute_partition_offsets(sorted_df, count("*"))
    row_number = _value_for_partition(row_offsets) + col("_position") + after
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def rank_with_running_total(
    df: DataFrame, order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add `rank` by `order`, plus the `running_total` and `grand_total` of integer `value_col`."""
    sorted_df = _range_partition_and_sort(df, order)
    row_offsets, sum_offsets = _compute_partition_offsets(
        sorted_df, count("*"), F.sum(value_col)
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_running_total = zeroifnull(F.sum(value_col).over(running_window))
    return sorted_df.select(
        *df.columns,
        (_value_for_partition(row_offsets) + col("_position")).alias("rank"),
        (_value_for_partition(sum_offsets) + local_running_total).alias(
            "running_total"
        ),
        lit(sum_offsets[-1]).cast("bigint").alias("grand_total"),
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `_slice` and the row's `_position`.

    The source partition ID is the last range key, so a large group of ties is spread over many
    partitions. Spark picks range boundaries by sampling, so the result is materialized: recomputing
    it could move rows to different partitions.
    """
    return materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            row_number_in_partition().alias("_position"),
        )
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, *aggregates: Column
) -> list[list[int]]:
    """For each integer aggregate, return each partition's offset followed by the grand total."""
    totals = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_slice").agg(*aggregates).collect()
    }
    zeros = [0] * len(aggregates)
    ordered_totals = [
        totals.get(index, zeros) for index in range(max(totals, default=0) + 1)
    ]
    return [
        list(accumulate((value or 0 for value in sums), initial=0))
        for sums in zip(*ordered_totals)
    ]


def _value_for_partition(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")[col("_slice")]
