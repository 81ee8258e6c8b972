"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import smeltery
from smeltery.files import Folder
from smeltery.llm.arrays import find_run_starts
from smeltery.operators.sizing import get_shuffle_partitions
from smeltery.scratch import scratch_path

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of short texts are bounded too.
ROW_BYTES = 256

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterable[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Columns]

_contexts_with_library = WeakSet()

# Warm up the C allocator. Until it has freed a large block, it returns every slice's arrays to the
# OS and must fault their pages in again, which costs up to a third of a task's runtime.
np.empty(30 << 20, np.uint8)


def sanitize_text(col_name: str = "text") -> Column:
    """Return `col_name` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def select_id_and_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only `doc_id`, the full sanitized `text` and `extra_cols` to avoid column conflicts."""
    return docs.select(col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def map_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    rebatch: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Apply `func` to each batch of `df`, after passing each task's batches through `rebatch`."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(filter(len, batches)):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `df` with about `slice_bytes` in `column`. Rows are never split."""

    def rebatch(batches: Batches) -> Batches:
        return (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch[column], slice_bytes)
        )

    return map_batches(df, func, schema, rebatch)


def map_groups(
    df: DataFrame,
    key: str,
    func: BatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Shuffle `df` by the integer `key` and apply `func` to batches of complete, sorted groups.

    Small groups are batched into one call, whereas `applyInArrow` makes one call per group. The
    caller must bound the group size.
    """
    partitioned_df = df.repartition(
        get_shuffle_partitions(df), key
    ).sortWithinPartitions(key)
    rebatch = partial(_rebatch_by_group, key=key, slice_bytes=slice_bytes)
    return map_batches(partitioned_df, func, schema, rebatch)


def iter_groups(batch: pa.RecordBatch, key: str) -> Batches:
    """Iterate over the groups in a batch from `map_groups`."""
    starts = find_run_starts(batch[key].to_numpy()).tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def rows_to_columns(rows: Sequence[Sequence], width: int) -> Columns:
    return (
        [list(column) for column in zip(*rows)] if rows else [[] for _ in range(width)]
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | np.ndarray | list], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF of type `return_type` that applies `func` to slices of a text column."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_schema(StructType.fromDDL(f"result {return_type}"))[0].type

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts, SLICE_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, return_type)


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each within `slice_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = find_run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(smeltery.__file__).parent
    zip_buffer = io.BytesIO()
    # If the library is itself imported from an archive, spark-submit has already shipped it.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, scratch_path(spark, "library"))
        folder.create_file("smeltery-tasks.zip", zip_buffer.getvalue())
        folder.discard_at_exit()
        spark.sparkContext.addPyFile(f"{folder.uri}/smeltery-tasks.zip")
    _contexts_with_library.add(spark.sparkContext)


def _rebatch_by_group(batches: Batches, key: str, slice_bytes: int) -> Batches:
    """Rebatch sorted `batches` to about `slice_bytes` each, splitting only where `key` changes."""
    pending_batches, last_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        group_starts = find_run_starts(keys)[int(keys[0] == last_key) :]
        rows_per_slice = max(1, len(batch) * slice_bytes // batch.nbytes)
        offset = 0
        for split_idx in group_starts[
            find_run_starts(group_starts // rows_per_slice)
        ].tolist():
            if pending_batches or split_idx:
                yield pa.concat_batches([*pending_batches, batch[offset:split_idx]])
            pending_batches, offset = [], split_idx
        pending_batches.append(batch[offset:])
        last_key = keys[-1]
    if pending_batches:
        yield pa.concat_batches(pending_batches)
