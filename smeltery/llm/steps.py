"""Limit the disk usage of a multi-step job to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from smeltery.scratch import short_lived_tables

# Without this, Spark keeps shuffle files until a garbage collection happens to find them unused.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete each step's shuffle files once its table is materialized, and the tables on exit.

    Yields a function that persists a result beyond the block. Later steps read only materialized
    tables, so losing an executor never makes Spark fetch the deleted shuffle files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_tables() as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
