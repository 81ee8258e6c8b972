"""Column profiling for any table: nulls, whitespace padding, cardinality and heavy hitters."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from smeltery.functions.amounts import total
from smeltery.functions.text import is_padded
from smeltery.operators.rows import create_small_df, union_by_name
from smeltery.profiling.sketches import HLL_BITS, merge_group_key
from smeltery.warehouse.table import BIGINT, INT, TEXT

_DECLARED_COLUMNS = {
    "table_name": TEXT,
    "column_name": TEXT,
    "padded_count": BIGINT,
    "max_length": INT,
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and approximate distinct count of each column.

    String columns also get a padded value count and a maximum length. Each table is scanned once,
    and only one small row per task and column is shuffled.
    """
    metrics_df = union_by_name(
        df.groupBy(merge_group_key())
        .agg(array(*map(_build_column_metrics, df.schema)).alias("columns"))
        .select(lit(name).alias("table_name"), inline("columns"))
        for name, df in tables.items()
    )
    # Add a default row per column so that empty tables still appear in the profile.
    default_rows = [
        (name, column.name, *([0, 0] if column.dataType == TEXT else [None, None]))
        for name, df in tables.items()
        for column in df.schema
    ]
    return (
        union_by_name(
            [
                metrics_df,
                create_small_df(
                    metrics_df.sparkSession, _DECLARED_COLUMNS, default_rows
                ),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            total("row_count").alias("row_count"),
            total("null_count").alias("null_count"),
            F.sum("padded_count").alias("padded_count"),
            F.max("max_length").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def _build_column_metrics(column: StructField) -> Column:
    value = col(column.name)
    text = value if column.dataType == TEXT else lit(None).cast(TEXT)
    # Hash first because the HLL sketch does not support dates or empty strings.
    value_hash = when(value.isNotNull(), xxhash64(value))
    return struct(
        lit(column.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        F.sum(is_padded(text).cast("int")).alias("padded_count"),
        F.max(length(text)).alias("max_length"),
        hll_sketch_agg(value_hash, HLL_BITS).alias("sketch"),
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float = 0.01
) -> DataFrame:
    """Return the values of each named key that occur in roughly `min_share` of rows or more.

    All values that reach the threshold are returned, and none below half of it. A frequent-items
    sketch counts them in a single pass, with memory usage that depends only on `min_share`.
    """
    # The sketch error is below 3 / max_tracked of the row count, i.e. a tenth of min_share.
    max_tracked = ceil(30 / min_share)
    k = ceil(2 / min_share) + 1
    keys_df = df.select(*(key.cast(TEXT).alias(name) for name, key in keys.items()))
    sketch = call_function(
        "approx_top_k_accumulate", col("key_value"), lit(max_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    return (
        keys_df.unpivot([], list(keys), "column_name", "key_value")
        .groupBy("column_name", merge_group_key())
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("column_name")
        .agg(top_k.alias("leaders"), F.sum("rows").alias("rows"))
        .select(
            "column_name", "rows", inline("leaders").alias("key_value", "line_estimate")
        )
        .filter(
            isnotnull("key_value")
            & (col("line_estimate") >= col("rows") * min_share * 0.75)
        )
        .drop("rows")
    )
