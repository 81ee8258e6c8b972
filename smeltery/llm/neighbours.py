"""Approximate nearest neighbour search by cosine similarity, using RaBitQ (Gao and Long, 2024).

Each vector is quantised to the sign bits of its randomly rotated residual from the block centroid,
plus two scalars. These give an unbiased inner product estimate and an error bound. Only vectors
whose upper bound reaches the block's top exact scores are reranked with exact scores.
"""

import math
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from smeltery.llm.arrays import ranges, find_run_starts, flatten_lists
from smeltery.llm.tasks import (
    Columns,
    rows_to_columns,
    iter_groups,
    map_groups,
    ship_library,
)
from smeltery.operators.joins import lookup
from smeltery.operators.sizing import get_shuffle_partitions
from smeltery.scratch import materialize

# Shorter vectors are projected up to this many dimensions, since longer codes have lower error.
MIN_CODE_BITS = 256
# Error bound in standard deviations. About 1 in 700 estimates is too low by more than this.
CONFIDENCE = 3.0
# Approximate total number of vector components per index block or query batch.
BLOCK_COMPONENTS = 1 << 20

_MAX_VALUES_PER_BATCH = 1 << 20
_BLOCK_SCHEMA = (
    "dimensions int, block long, ids array<long>, centre array<double>, codes binary, "
)
_BLOCK_SCHEMA += "scales array<float>, errors array<float>, vectors binary"


def build_index(
    embeddings: DataFrame, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Encode `embeddings` (`vec_id`, `embedding`) into a storable index with one row per block.

    Vectors are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.
    """
    vectors = _assign_blocks(
        _filter_valid_embeddings(embeddings), "block", block_components
    )
    keyed = vectors.withColumn("key", xxhash64("dimensions", "block"))
    return map_groups(keyed, "key", _encode_blocks, _BLOCK_SCHEMA)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = CONFIDENCE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each of `queries` (`vec_id`, `embedding`).

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact cosine `score` of the original
    vectors. Ties are broken by the smaller id, and a query never matches its own id. Every query
    batch is compared with every block of `index`, which is read twice and should be materialized.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Only vectors of the same dimension are compared. Duplicate ids are
    deduplicated by keeping the greatest vector. Empty inputs return no rows, and other columns are
    ignored.
    """
    batched_queries = materialize(
        _assign_blocks(_filter_valid_embeddings(queries), "batch", block_components)
    )
    tile_keys = ["dimensions", "block", "batch"]
    sides = _replicate_per_block(index, "batch", batched_queries), _replicate_per_block(
        batched_queries, "block", index
    )
    blocks, batches = (
        side.repartition(get_shuffle_partitions(side), *tile_keys) for side in sides
    )
    ship_library(index.sparkSession)

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_block(block, batch, k, confidence)

    candidates = (
        blocks.groupBy(*tile_keys)
        .cogroup(batches.groupBy(*tile_keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    valid = vectors.filter(
        isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("dimensions", size("vector"))


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_components: int
) -> DataFrame:
    num_blocks = ceil(F.sum("dimensions") / block_components).alias("blocks")
    joined = lookup(
        vectors,
        materialize(vectors.groupBy("dimensions").agg(num_blocks)),
        "dimensions",
    )
    return joined.withColumn(block_col, pmod(xxhash64("vec_id"), "blocks")).drop(
        "blocks"
    )


def _replicate_per_block(
    rows: DataFrame, block_col: str, others: DataFrame
) -> DataFrame:
    """Replicate `rows` for each `block_col` from 0 to its maximum in `others`, per dimension."""
    max_blocks = materialize(
        others.groupBy("dimensions").agg(F.max(block_col).alias(block_col))
    )
    matched = lookup(rows, max_blocks, "dimensions", "inner")
    return matched.withColumn(block_col, explode(sequence(lit(0), block_col)))


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """Return a fixed random projection into code space that preserves lengths and angles."""
    bits = max(MIN_CODE_BITS, 64 * math.ceil(dimensions / 64))
    q, r = np.linalg.qr(np.random.RandomState(0).standard_normal((bits, dimensions)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)


def encode(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Normalise and quantise `vectors`, returning the centroid, packed codes, scales and errors."""
    unit_vectors = _l2_normalise(vectors)
    centroid = unit_vectors.mean(0)
    rotated = (unit_vectors - centroid).astype(np.float32) @ rotation(vectors.shape[1])
    bits = rotated.shape[1]
    squared_norms = np.square(rotated).sum(1)
    scales = squared_norms / np.maximum(
        np.abs(rotated).sum(1), np.finfo(np.float32).tiny
    )
    errors = np.sqrt(
        np.maximum(bits * np.square(scales) - squared_norms, 0) / (bits - 1)
    )
    return centroid, np.packbits(rotated > 0, axis=1), scales, errors


def _encode_blocks(batch: pa.RecordBatch) -> Columns:
    blocks = []
    for block in iter_groups(batch, "key"):
        block = block.sort_by("vec_id")
        vectors = _to_scaled_matrix(block["vector"])
        centroid, codes, scales, errors = encode(vectors)
        metadata = (
            vectors.shape[1],
            block["block"][0].as_py(),
            block["vec_id"].to_numpy(),
        )
        blocks.append(
            (*metadata, centroid, codes.tobytes(), scales, errors, vectors.tobytes())
        )
    return rows_to_columns(blocks, 8)


def _search_block(
    block: pa.Table, queries: pa.Table, k: int, confidence: float
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(block) and len(queries):
        ids, centroid, scales, errors = (
            block[name][0].values.to_numpy()
            for name in ("ids", "centre", "scales", "errors")
        )
        codes = np.frombuffer(block["codes"][0].as_buffer(), np.uint8).reshape(
            len(ids), -1
        )
        vectors = np.frombuffer(block["vectors"][0].as_py()).reshape(len(ids), -1)
        decoded = (np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1) * scales[
            :, None
        ]
        # The epsilon covers float32 rounding for codes with no quantisation error.
        margins = np.float32(confidence) * errors + np.float32(1e-5)
        for chunk in queries.to_batches(max(1, _MAX_VALUES_PER_BATCH // len(ids))):
            query_ids = chunk["vec_id"].to_numpy()
            query_vectors = _to_scaled_matrix(chunk["vector"])
            unit_queries = _l2_normalise(query_vectors)
            upper_bounds = (
                unit_queries.astype(np.float32) @ rotation(len(centroid)) @ decoded.T
            )
            upper_bounds += (
                margins + (unit_queries @ centroid).astype(np.float32)[:, None]
            )
            upper_bounds[query_ids[:, None] == ids] = -np.inf
            query_idx, vector_idx, scores = _rerank(
                upper_bounds, partial(_compute_cosines, query_vectors, vectors), k
            )
            results.append((query_ids[query_idx], ids[vector_idx], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank(
    upper_bounds: np.ndarray, score_fn: partial, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top `k` (query index, vector index, score), pruning by `upper_bounds`."""
    num_queries = len(upper_bounds)
    top_k = min(k, upper_bounds.shape[1])
    query_idx = np.repeat(np.arange(num_queries), top_k)
    vector_idx = np.argpartition(upper_bounds, -top_k, axis=1)[:, -top_k:].ravel()
    is_valid = np.isfinite(upper_bounds[query_idx, vector_idx])
    thresholds = (
        np.where(is_valid, score_fn(query_idx, vector_idx), 2)
        .reshape(num_queries, top_k)
        .min(1)
    )
    is_candidate = upper_bounds >= thresholds[:, None]
    is_candidate[query_idx, vector_idx] = is_valid
    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = score_fn(query_idx, vector_idx)
    order = np.lexsort((vector_idx, -scores, query_idx))
    starts = find_run_starts(query_idx[order])
    top_idx = order[ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))]
    return query_idx[top_idx], vector_idx[top_idx], scores[top_idx]


def _compute_cosines(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair from `left[rows]` and `right[others]`.

    Sums per pair instead of using a matrix product, so that identical vectors tie exactly.
    """
    scores = np.empty(len(rows))
    chunk_size = max(1, _MAX_VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        left_chunk = left[rows[chunk]]
        right_chunk = right[others[chunk]]
        norms = np.linalg.norm(left_chunk, axis=1) * np.linalg.norm(right_chunk, axis=1)
        scores[chunk] = (left_chunk * right_chunk).sum(1) / norms
    return scores


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack `vectors` as rows, each scaled by a power of two so squares don't over- or underflow."""
    matrix = flatten_lists(vectors)[0].reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
