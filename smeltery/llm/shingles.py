"""Compute word shingle sets and count how many of their shingles occur elsewhere in a corpus."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from smeltery.llm.arrays import (
    to_list_array,
    bytes_of,
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
    flatten_lists,
)
from smeltery.llm.hashing import (
    GOLDEN_GAMMA,
    find_words,
    is_whitespace,
    mix64,
    hash_spans,
)
from smeltery.llm.tasks import Columns, map_groups, map_texts
from smeltery.operators.sizing import get_shuffle_partitions

# Approximate number of shingles compared in one call.
SHINGLES_PER_BUCKET = 1 << 20

# A slice of this size has at most 2 ** 13 + 1 rows, so a row index fits in a shingle's low bits.
_SLICE_BYTES, _ROW_BITS = 1 << 21, np.uint64(14)
_HALF_HASH_BITS = np.uint64(32)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct `width`-word shingles, and their offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a
    text with no words yields none.
    """
    data, offsets = bytes_of(pc.ascii_lower(texts))
    words = find_words(~is_whitespace(data), offsets)
    counts = np.diff(words.offsets)
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + (width - 1) * len(texts), np.uint64)
    padded_hashes[ranges(padded_starts, counts)] = hash_spans(
        data, words.starts, words.ends
    )
    hashes = padded_hashes
    for word_offset in range(1, width):
        hashes = hashes[:-1] * GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(29)
        hashes += padded_hashes[word_offset:]

    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(hashes[ranges(padded_starts, counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = find_run_starts(shingles, offsets_to_segment_ids(offsets))
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def count_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return an upper bound per `doc_id` on the number of shingles `shared` with any other row.

    Documents with a bound of 0 are omitted. Each shingle is shuffled as a four-byte hash, and only
    once per slice of rows, so even one that occurs in a third of all documents causes little bucket
    skew. Collisions between truncated hashes can only raise the bound.
    """
    num_doc_buckets = 1 + total_shingles // SHINGLES_PER_BUCKET
    # Sort so that a retried task produces the same slices, as some buckets may already have read
    # the output of its first attempt.
    bucketed_df = map_texts(
        texts.sortWithinPartitions("doc_id", "text"),
        partial(
            _bucket_shingles,
            width=width,
            buckets=max(num_doc_buckets, 2 * get_shuffle_partitions(texts)),
        ),
        "bucket long, shingles array<int>, holders array<long>",
        slice_bytes=_SLICE_BYTES,
    )
    partial_counts_df = map_groups(
        bucketed_df,
        "bucket",
        partial(_count_shared_in_bucket, homes=num_doc_buckets),
        "home long, holders array<long>, counts array<int>",
    )
    return map_groups(
        partial_counts_df, "home", _sum_partial_counts, "doc_id long, shared long"
    )


def _bucket_shingles(batch: pa.RecordBatch, width: int, buckets: int) -> Columns:
    """Hash-partition a slice's shingles, returning one row per bucket.

    Shingles duplicated within the slice are emitted only once. To keep them in the count, each
    document emits one placeholder derived from its id for each such shingle, plus one extra so that
    its placeholders are always detected as duplicates.
    """
    shingles, offsets = compute_shingle_sets(batch["text"], width)
    doc_ids = batch["doc_id"].to_numpy()
    shingles, row_indices, is_shared = _sort_and_flag_duplicates(
        shingles.view(np.uint64) >> _ROW_BITS, offsets_to_segment_ids(offsets)
    )
    unique_indices = find_run_starts(shingles)
    placeholder_rows = np.append(
        row_indices[is_shared], distinct(row_indices[is_shared])
    )
    shingles = np.append(
        shingles[unique_indices],
        mix64(doc_ids.view(np.uint64))[placeholder_rows] >> _ROW_BITS,
    )
    row_indices = np.append(row_indices[unique_indices], placeholder_rows)

    bucket_ids = (
        (shingles >> (_HALF_HASH_BITS - _ROW_BITS)) * np.uint64(buckets)
        >> _HALF_HASH_BITS
    ).view(np.int64)
    # Keep each document's shingles contiguous so that the `holders` column compresses well.
    order = np.argsort(bucket_ids * len(doc_ids) + row_indices)
    return _collect_lists_by_key(
        bucket_ids[order], shingles[order].astype(np.int32), doc_ids[row_indices[order]]
    )


def _count_shared_in_bucket(bucket: pa.RecordBatch, homes: int) -> Columns:
    shingles = flatten_lists(bucket["shingles"])[0].view(np.uint32).astype(np.uint64)
    _, positions, is_shared = _sort_and_flag_duplicates(
        shingles, np.arange(len(shingles)), _HALF_HASH_BITS
    )
    doc_ids, counts = np.unique(
        flatten_lists(bucket["holders"])[0][positions[is_shared]], return_counts=True
    )
    doc_buckets = (mix64(doc_ids.view(np.uint64)) % np.uint64(homes)).view(np.int64)
    order = np.argsort(doc_buckets)
    return _collect_lists_by_key(doc_buckets[order], doc_ids[order], counts[order])


def _sum_partial_counts(tallies: pa.RecordBatch) -> Columns:
    doc_ids, inverse_indices = np.unique(
        flatten_lists(tallies["holders"])[0], return_inverse=True
    )
    return doc_ids, np.bincount(
        inverse_indices, flatten_lists(tallies["counts"])[0]
    ).astype(np.int64)


def _collect_lists_by_key(sorted_keys: np.ndarray, *columns: np.ndarray) -> Columns:
    starts = find_run_starts(sorted_keys)
    offsets = np.append(starts, len(sorted_keys))
    return sorted_keys[starts], *(to_list_array(column, offsets) for column in columns)


def _sort_and_flag_duplicates(
    values: np.ndarray, tags: np.ndarray, tag_bits: np.uint64 = _ROW_BITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted `values`, their `tags`, and a mask of values that occur more than once."""
    packed = np.sort(values << tag_bits | tags.view(np.uint64))
    values = packed >> tag_bits
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    tags = (packed - (values << tag_bits)).view(np.int64)
    return values, tags, equals_previous[:-1] | equals_previous[1:]
