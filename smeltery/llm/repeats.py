"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

Two suffixes can match only if their first `min_bytes` are equal, so the suffix array is built in
independent shards that need no merging:

1. Suffixes are partitioned by their *anchor* (minimizer), the smallest n-gram hash within their
   first `min_bytes`. Equal prefixes have equal anchors. Consecutive suffixes usually share an
   anchor and are shuffled together as one *piece* of text. Pieces whose anchor occurs only once
   cannot match and are dropped, and at most two copies of identical pieces are kept.
2. Each shard is sorted with the difference-cover algorithm, and adjacent prefixes are compared.
3. Pieces of a skewed anchor that would overflow a shard are repartitioned by longer n-grams, and
   finally by the whole prefix. Even a passage in a third of all documents overloads no single task.
4. The ranges found in a piece are joined back to its *occurrences*. Identical texts share their
   occurrences, and back-to-back repeats of a piece, as in periodic text, collapse into one.

Word-level repeats are found by the same steps, with word hashes in place of bytes.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    least,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from smeltery.llm.arrays import (
    bytes_of,
    merge_ranges,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
)
from smeltery.llm.difference_cover import (
    shares_prefix_with_neighbour,
    build_suffix_array,
)
from smeltery.llm.hashing import (
    find_words,
    gram_hashes,
    is_whitespace,
    hash_spans,
    word_gram_hashes,
)
from smeltery.llm.steps import stepwise
from smeltery.llm.tasks import Columns, map_groups, map_texts
from smeltery.operators.joins import lookup
from smeltery.scratch import materialize, materialize_with_metrics

MIN_BYTES = 400
# Maximum text per anchor to sort in one shard. Sorting needs about 150 times as much memory.
ANCHOR_BYTES = 1 << 20
# Target shard size, chosen to fit in the CPU cache. An anchor is never split across shards.
SHARD_BYTES = 1 << 15
# Maximum suffixes per piece, needed because periodic text has the same anchor throughout.
PIECE_SUFFIXES = 2048


class _SymbolUnit(NamedTuple):
    """The unit of lengths and positions: `width`-byte symbols, with their readers and hasher."""

    width: int
    read_texts: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    read_pieces: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    hash_grams: Callable[[np.ndarray, int], np.ndarray]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_of(texts)
    words = find_words(~is_whitespace(data), offsets)
    return hash_spans(data, words.starts, words.ends), words.offsets


def _read_stored_hashes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_of(pieces)
    return data.view(np.uint64), offsets // 8


_BYTE_UNIT = _SymbolUnit(1, bytes_of, bytes_of, gram_hashes)
_WORD_UNIT = _SymbolUnit(8, _hash_words, _read_stored_hashes, word_gram_hashes)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    anchor_bytes: int = ANCHOR_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Returns one row per document: `doc_id`, `n_bytes` of its UTF-8 `text`, the maximal `removed`
    byte ranges (`start`, exclusive `end`) and the `kept` bytes, which may end mid-character. All
    occurrences are removed, including the first. They may overlap or lie in the same document, but
    never span documents. `anchor_bytes` bounds task memory and does not affect the result.

    A long run of short words can fall below `min_bytes`. If `min_words` is set, an extra `passages`
    column reports, without removing them, the maximal passages covered by repeated runs of that
    many words, each as a byte range and a count of `words`. Words are split on ASCII whitespace.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as
    repeats. `doc_id` is passed through, so it may be null or duplicated. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    text = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(
        col("doc_id").cast("long"),
        unhex(substring(sha2(text, 256), 1, 32)).alias("text_id"),
        text.alias("text"),
    )
    repeat_ranges = _collect_ranges_per_text(texts, _BYTE_UNIT, min_bytes, anchor_bytes)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    if min_words is not None:
        word_ranges = _collect_ranges_per_text(
            texts, _WORD_UNIT, min_words, anchor_bytes
        )
        repeat_ranges = repeat_ranges.join(
            word_ranges.toDF("text_id", "word_ranges"), "text_id", "full"
        )
        schema += ", passages array<struct<start: long, end: long, words: long>>"
    remove_fn = _remove_ranges if min_words is None else _remove_and_locate_ranges
    return map_texts(
        lookup(texts, repeat_ranges, "text_id").drop("text_id"), remove_fn, schema
    )


def _collect_ranges_per_text(
    texts: DataFrame, unit: _SymbolUnit, length: int, anchor_bytes: int
) -> DataFrame:
    """Collect the repeated `ranges` per `text_id`, omitting texts without repeats."""
    with stepwise(texts.sparkSession) as persist:
        with_copies = texts.select("text_id", "text", lit(1).alias("copies"))
        repeats = _find_repeated_ranges(
            with_copies, unit, -(-length // 4), length, anchor_bytes
        )
        per_text = repeats.groupBy("text_id")
        return persist(
            per_text.agg(collect_list(array("start", "end")).alias("ranges"))
        )


def _find_repeated_ranges(
    texts: DataFrame, unit: _SymbolUnit, gram: int, length: int, anchor_bytes: int
) -> DataFrame:
    """Find ranges (`text_id`, `start`, `end`) covering all repeats, using anchors of size `gram`.

    Each row of `texts` represents `copies` occurrences of its text.
    """
    occurrences = _find_shared_anchor_occurrences(texts, unit, gram, length)
    pieces, metrics = materialize_with_metrics(
        _deduplicate_pieces(occurrences, texts, unit, anchor_bytes),
        crowded=count_if("crowded"),
    )
    if metrics["crowded"] and gram < length:
        skewed_pieces = pieces.filter("crowded").select(
            col("piece").alias("text_id"), "text", "copies"
        )
        piece_unit = unit._replace(read_texts=unit.read_pieces)
        next_gram = length - (length - gram) // 10
        skewed_repeats = _find_repeated_ranges(
            skewed_pieces, piece_unit, next_gram, length, anchor_bytes
        )
        repeats = _search_shards(pieces.filter("NOT crowded"), unit, length).union(
            _merge_piece_ranges(skewed_repeats)
        )
    else:
        repeats = _search_shards(pieces, unit, length)
    # A duplicated piece is a single range covering all of it, so this join is never many-to-many.
    return lookup(occurrences, repeats, "piece", "inner").select(
        "text_id",
        (col("at") + col("start")).alias("start"),
        (col("last_at") + col("end")).alias("end"),
    )


def _merge_piece_ranges(repeats: DataFrame) -> DataFrame:
    """Merge each piece's overlapping or adjacent ranges, as each is joined to every occurrence."""
    window = Window.partitionBy("text_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("text_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_shared_anchor_occurrences(
    texts: DataFrame, unit: _SymbolUnit, gram: int, length: int
) -> DataFrame:
    """Locate the pieces whose anchor occurs more than once, without shuffling any text.

    Each row covers a run of occurrences from offset `at` to `last_at`, counted in `copies`.
    """
    occurrences = materialize(
        map_texts(
            texts,
            partial(_extract_anchor_suffixes, unit=unit, gram=gram, length=length),
            "anchor long, piece binary, text_id binary, at long, last_at long, size int, "
            "copies long, periodic boolean",
            slice_bytes=unit.width << 16,
        )
    )
    count_per_row = col("copies") * when(col("periodic"), 2).otherwise(1)
    anchor_count = F.sum(count_per_row).alias("occurrences")
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(anchor_count)
        .filter("occurrences > 1")
        .select("anchor")
    )
    candidates = lookup(occurrences, shared_anchors, "anchor", "left_semi")
    per_location = candidates.groupBy(
        "anchor", "piece", "text_id", "at", "last_at", "size"
    )
    return materialize(per_location.agg(F.sum("copies").alias("copies")))


def _extract_anchor_suffixes(
    batch: pa.RecordBatch, unit: _SymbolUnit, gram: int, length: int
) -> Columns:
    data, offsets = unit.read_texts(batch["text"])
    anchors = grams = unit.hash_grams(data, gram)
    window_size = gram
    while window_size < length:
        step = min(window_size - gram + 1, length - window_size)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        window_size = window_size + step

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([find_run_starts(anchors), offsets, start_limits])
    )
    texts = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    runs = np.flatnonzero(boundaries[:-1] < start_limits[texts])
    pieces_per_run = -((boundaries[runs] - boundaries[runs + 1]) // PIECE_SUFFIXES)
    runs = np.repeat(runs, pieces_per_run)
    starts = boundaries[runs] + PIECE_SUFFIXES * ranges(0, pieces_per_run)
    ends = np.minimum(starts + PIECE_SUFFIXES, boundaries[runs + 1]) + length - 1
    # If a suffix starts with its anchor and the next has the same anchor, it recurs in the piece.
    anchor_positions = np.flatnonzero(anchors == grams[: len(anchors)])
    anchors_before_first, anchors_before_last = np.searchsorted(
        anchor_positions, [starts, ends - length]
    )
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    pieces = pa.array(digests, pa.binary())
    first_idx, last_idx, counts = _collapse_adjacent_pieces(
        pieces, texts[runs], starts, ends
    )
    text_idx = texts[runs[first_idx]]
    return (
        anchors[starts[first_idx]].view(np.int64),
        pieces.take(first_idx),
        batch["text_id"].take(text_idx),
        starts[first_idx] - offsets[text_idx],
        starts[last_idx] - offsets[text_idx],
        (ends - starts)[first_idx],
        counts * batch["copies"].to_numpy()[text_idx],
        (anchors_before_last > anchors_before_first)[first_idx],
    )


def _collapse_adjacent_pieces(
    pieces: pa.Array, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal `pieces` that overlap or touch in a text into (first index, last index, count)."""
    piece_ids = pieces.dictionary_encode().indices.to_numpy()
    order = np.argsort(piece_ids, kind="stable")
    gaps = np.cumsum(starts[order] > np.roll(ends[order], 1))
    run_starts = find_run_starts(piece_ids[order], texts[order], gaps)
    counts = np.diff(run_starts, append=len(order))
    return order[run_starts], order[run_starts + counts - 1], counts


def _deduplicate_pieces(
    occurrences: DataFrame, texts: DataFrame, unit: _SymbolUnit, anchor_bytes: int
) -> DataFrame:
    """Return each distinct piece with its text, `copies` (1 or 2) and anchor skew flag `crowded`."""
    pieces = occurrences.groupBy("anchor", "piece", "size").agg(
        least(F.sum("copies"), lit(2)).alias("copies"),
        F.min(struct("text_id", "at")).alias("first"),
    )
    skew_flags = pieces.groupBy("anchor").agg(
        (F.sum(col("size") * col("copies")) > anchor_bytes).alias("crowded")
    )
    piece_struct = struct("anchor", "piece", "copies", "crowded", "first.at", "size")
    pieces_by_text = lookup(pieces, skew_flags, "anchor").groupBy("first.text_id")
    distinct_texts = texts.drop("copies").dropDuplicates(["text_id"])
    return map_texts(
        distinct_texts.join(
            pieces_by_text.agg(collect_list(piece_struct).alias("pieces")), "text_id"
        ),
        partial(_read_pieces, unit=unit),
        "anchor long, piece binary, copies long, crowded boolean, text binary",
    )


def _read_pieces(batch: pa.RecordBatch, unit: _SymbolUnit) -> Columns:
    data, offsets = unit.read_texts(batch["text"])
    *metadata, piece_offsets, sizes = batch["pieces"].flatten().flatten()
    starts = (
        offsets[offsets_to_segment_ids(batch["pieces"].offsets.to_numpy())]
        + piece_offsets.to_numpy()
    )
    spans = zip(starts.tolist(), sizes.to_pylist())
    return *metadata, [data[start : start + size].tobytes() for start, size in spans]


def _search_shards(pieces: DataFrame, unit: _SymbolUnit, length: int) -> DataFrame:
    return map_groups(
        pieces.drop("crowded"),
        "anchor",
        partial(_find_repeats_in_shard, unit=unit, length=length),
        "piece binary, start long, end long",
        SHARD_BYTES * unit.width,
    )


def _find_repeats_in_shard(
    shard: pa.RecordBatch, unit: _SymbolUnit, length: int
) -> Columns:
    """Find the ranges in each piece covered by a prefix shared with a suffix array neighbour."""
    second_copies = shard["text"].filter(shard["copies"].to_numpy() > 1)
    data, offsets = unit.read_pieces(pa.concat_arrays([shard["text"], second_copies]))
    symbols = (
        data
        if unit.width == 1
        else pa.array(data).dictionary_encode().indices.to_numpy()
    )
    suffixes = build_suffix_array(symbols.astype(np.int64) + 1, length)
    pieces = offsets_to_segment_ids(offsets)
    suffixes = suffixes[suffixes + length <= offsets[1:][pieces[suffixes]]]
    repeated = np.sort(suffixes[shares_prefix_with_neighbour(data, suffixes, length)])
    repeated = repeated[repeated < offsets[len(shard)]]

    run_starts = find_run_starts(repeated - np.arange(len(repeated)), pieces[repeated])
    piece_idx = pieces[repeated[run_starts]]
    starts = repeated[run_starts] - offsets[piece_idx]
    ends = starts + np.diff(run_starts, append=len(repeated)) + length - 1
    return shard["piece"].take(piece_idx), starts, ends


def _remove_ranges(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    removed_ranges = []
    cleaned_texts = []
    for text, repeat_ranges in zip(texts, batch["ranges"].to_pylist()):
        merged = merge_ranges(repeat_ranges or [])
        boundaries = [0, *(boundary for span in merged for boundary in span), len(text)]
        removed_ranges.append(merged)
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return batch["doc_id"], list(map(len, texts)), removed_ranges, cleaned_texts


def _remove_and_locate_ranges(batch: pa.RecordBatch) -> Columns:
    passages = [[] for _ in range(len(batch))]
    word_ranges = batch["word_ranges"].to_pylist()
    rows = np.flatnonzero(batch["word_ranges"].is_valid())
    data, offsets = bytes_of(batch["text"].take(rows))
    words = find_words(~is_whitespace(data), offsets)
    for row, offset, first_word in zip(rows, offsets, words.offsets):
        passages[row] = [
            (
                words.starts[first_word + start] - offset,
                words.ends[first_word + end - 1] - offset,
                end - start,
            )
            for start, end in merge_ranges(word_ranges[row])
        ]
    return *_remove_ranges(batch), passages
