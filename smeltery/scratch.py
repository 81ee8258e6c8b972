"""Temporary storage in the cluster's shared checkpoint directory."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from smeltery.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[Folder] | None] = ContextVar("short_lived", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that survives executor loss.

    If no checkpoint directory is configured, fall back to a folder in the Spark SQL warehouse,
    which executors also share. That folder is deleted when the application exits.
    """
    app_dir = f"smeltery-{spark.sparkContext.applicationId}"
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        warehouse_folder = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if not warehouse_folder.holds(app_dir):
            Folder(spark, warehouse_folder.make(app_dir)).discard_at_exit()
        base_dir = warehouse_folder.path
    return f"{base_dir.rstrip('/')}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a shared Parquet table, kept until the application exits, and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    supports column pruning and has accurate size statistics for Spark's join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    # The write fails if the path exists, so cleanup only ever deletes a folder created here.
    rows.write.mode("errorifexists").parquet(path)
    if (temp_folders := _temp_folders.get()) is None:
        Folder(spark, path).discard_at_exit()
    else:
        temp_folders.append(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables that `materialize` writes inside this block when the block exits.

    Yields a `materialize` bound to the outer context, for results that must outlive the block.
    """
    outer_context, temp_folders = copy_context(), []
    token = _temp_folders.set(temp_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the row count (key `rows`) and the named aggregates."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (key `rows`) and `metrics` on write."""
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_exprs), observation
