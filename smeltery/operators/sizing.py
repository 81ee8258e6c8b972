"""Size estimates from plan statistics. They run no job and let small inputs skip skew handling."""

from pyspark.sql import DataFrame


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast `df` in a join."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if it is disabled."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is at most one input file split."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).filesMaxPartitionBytes()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
