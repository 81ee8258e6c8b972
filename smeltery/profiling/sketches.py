"""Shared settings for sketch aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, spark_partition_id

# HyperLogLog with 2 ** 14 buckets has about 0.8% error and is nearly exact at low cardinality.
HLL_BITS = 14
MERGE_GROUPS = 256


def merge_group_key() -> Column:
    """Return a grouping key that pre-aggregates per-task sketches before the final merge."""
    return pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("_merge_group")
