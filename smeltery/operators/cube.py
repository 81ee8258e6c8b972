"""Exact distinct counts at every level of a cube."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    grouping,
    inline,
    isnotnull,
    sort_array,
    struct,
)


def rollup_level(dimensions: Sequence[str]) -> Column:
    """Return a bitmask of the rolled-up dimensions, with the first as the most significant bit."""
    bits = [
        grouping(name) * 2**position
        for position, name in enumerate(reversed(dimensions))
    ]
    return sum(bits).alias("rollup_level")


def cube_distinct(
    df: DataFrame, dimensions: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count distinct non-null `value_col` values, as `output_col`, in each cube cell that has any.

    Spark's built-in cube shuffles every value once per level. Here each value is shuffled once to
    collect its cell set: the finest-grained cells it occurs in, bounded by the result's row count.
    Values with the same cell set contribute equally at every level, so only the distinct cell sets
    are rolled up.
    """
    cell_sets = (
        df.filter(isnotnull(value_col))
        .groupBy(value_col)
        .agg(sort_array(collect_set(struct(*dimensions))).alias("_cells"))
        .groupBy("_cells")
        .agg(F.min(value_col).alias("_footprint"), count("*").alias("_values"))
        .select("_footprint", "_values", inline("_cells"))
    )
    grouping_sets = [
        ["_footprint", "_values", *group_cols]
        for size in range(len(dimensions) + 1)
        for group_cols in combinations(dimensions, size)
    ]
    return (
        cell_sets.groupingSets(grouping_sets, *cell_sets.columns)
        .agg(rollup_level(dimensions))
        .groupBy("rollup_level", *dimensions)
        .agg(F.sum("_values").alias(output_col))
    )
