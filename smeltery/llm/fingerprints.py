"""Document fingerprints by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text is split into phrases, which are merged level by level until a single phrase remains. Phrase
boundaries are chosen by deterministic coin tossing on the hashes of a few neighbouring phrases,
never by position. Identical substrings therefore parse the same way wherever they occur, except
near their edges, and their interior phrases have the same hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from smeltery.llm.arrays import bytes_of, lengths_to_offsets
from smeltery.llm.hashing import mix64
from smeltery.llm.tasks import (
    Columns,
    select_id_and_text,
    map_texts,
    ship_library,
    make_text_udf,
)

SKETCH_BINS = 64
# Shorter phrases match by chance in unrelated texts, so they are only used for short texts.
MIN_PHRASE_CHARS = 12

# Four rounds reduce 64-bit hashes to six colours, so a phrase has at most 13 children.
_COIN_TOSS_ROUNDS = 4
_POSITION_WEIGHTS = mix64(np.arange(16, dtype=np.uint64)) | np.uint64(1)
_NAME_DIGITS, _BIN_DIGITS = 16, 4


class Phrases(NamedTuple):
    """One level of the parse tree.

    `names` holds the phrase hashes. Positions are code point offsets into the concatenated texts.
    """

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opens_text: np.ndarray

    def joined(self, first_indices: np.ndarray, hashes: np.ndarray) -> "Phrases":
        """Merge consecutive phrases into new ones with `hashes`, starting at `first_indices`."""
        last_indices = np.append(first_indices[1:], len(self.names)) - 1
        return Phrases(
            hashes,
            self.starts[first_indices],
            self.ends[last_indices],
            self.opens_text[first_indices],
        )

    def is_whole_text(self) -> np.ndarray:
        return self.opens_text & np.append(self.opens_text[1:], True)


def fingerprint(text: Column | str) -> Column:
    """Return 272 hex digits: the text's root hash, then a MinHash sketch of its phrase hashes.

    Identical texts have identical fingerprints, regardless of other rows and columns. Null is
    treated as the empty string, whose fingerprint is all zeros. Long texts are not truncated.
    """
    return make_text_udf(fingerprints_of, "string")(
        coalesce(make_valid_utf8(text), lit(""))
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of phrases that two texts share, from 0 to 1, from their fingerprints.

    Identical texts, including empty ones, score 1. A null fingerprint is treated as the
    fingerprint of the empty string.
    """
    ship_library(SparkSession.active())
    empty = lit("0" * (_NAME_DIGITS + SKETCH_BINS * _BIN_DIGITS))
    return arrow_udf(likeness_of, "double")(
        coalesce(one, empty), coalesce(other, empty)
    )


def compute_phrase_signatures(docs: DataFrame, min_chars: int = 64) -> DataFrame:
    """Return one row per phrase of at least `min_chars` characters.

    The columns are `doc_id`, `level`, `start`, `end` (exclusive) and `name` (the phrase hash).
    Join on `name` to find passages shared between documents. Null and empty texts produce no rows,
    and duplicate rows produce duplicate phrases. `doc_id` is passed through unchanged, and other
    input columns are ignored.
    """
    return map_texts(
        select_id_and_text(docs),
        partial(_compute_batch_signatures, min_chars=min_chars),
        "doc_id long, level int, start long, end long, name long",
    )


def parse(texts: pa.Array) -> Iterator[Phrases]:
    """Yield the parse tree levels of `texts`, from code points up to one phrase per text."""
    offsets = _get_char_offsets(texts)
    code_points = np.frombuffer(
        str(bytes_of(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True
    boundaries = np.arange(len(code_points) + 1, dtype=np.int32)
    level = Phrases(
        code_points + np.uint64(1), boundaries[:-1], boundaries[1:], is_text_start[:-1]
    )
    while len(level.names):
        yield level
        if (finished := level.is_whole_text()).all():
            return
        if finished.any():
            level = Phrases(*(column[~finished] for column in level))
        level = _merge_at_landmarks(_merge_runs(level))


def _merge_runs(level: Phrases) -> Phrases:
    """Merge each run of equal hashes into one phrase, as coin tossing needs distinct neighbours."""
    run_starts = np.flatnonzero(
        level.opens_text | (level.names != np.roll(level.names, 1))
    )
    if len(run_starts) == len(level.names):
        return level
    hashes = level.names[run_starts]
    run_lengths = np.diff(run_starts, append=len(level.names))
    repeated = np.flatnonzero(run_lengths > 1)
    hashes[repeated] = mix64(
        mix64(hashes[repeated]) + run_lengths[repeated].view(np.uint64)
    )
    return level.joined(run_starts, hashes)


def _merge_at_landmarks(level: Phrases) -> Phrases:
    """Start a new phrase at each local colour maximum and derive its hash from its children."""
    colours = level.names
    is_text_start = level.opens_text
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _reduce_colours(colours, is_text_start)
    is_phrase_start = is_text_start.copy()
    is_peak = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_phrase_start[1:-1] |= is_peak & ~is_text_start[:-2] & ~is_text_start[2:]
    first_indices = np.flatnonzero(is_phrase_start)
    position_deltas = np.ones(len(colours), np.int64)
    position_deltas[first_indices] = 1 - np.diff(first_indices, prepend=-1)
    prefix_sums = np.cumsum(level.names * _POSITION_WEIGHTS[np.cumsum(position_deltas)])
    prefix_sums = prefix_sums[np.append(first_indices[1:], len(colours)) - 1]
    return level.joined(
        first_indices, mix64(np.diff(prefix_sums, prepend=np.uint64(0)))
    )


def _reduce_colours(colours: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Recolour by the lowest bit that differs from the left neighbour; neighbours stay distinct."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits |= is_text_start
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)


def fingerprints_of(texts: pa.Array) -> list[str]:
    offsets = _get_char_offsets(texts)
    min_lengths = np.clip(np.diff(offsets) // 16, 1, MIN_PHRASE_CHARS).astype(np.int32)
    empty_bin = np.iinfo(np.uint64).max
    root_hashes = np.zeros(len(texts), ">u8")
    min_hashes = np.full(len(texts) * SKETCH_BINS, empty_bin)
    for level in parse(texts):
        counts = np.diff(np.searchsorted(level.starts, offsets.astype(np.int32)))
        eligible = np.flatnonzero(
            level.ends - level.starts >= np.repeat(min_lengths, counts)
        )
        hashes = mix64(level.names[eligible])
        text_ids = _find_segment_ids(offsets, level.starts[eligible])
        np.minimum.at(
            min_hashes,
            text_ids * SKETCH_BINS + (hashes % SKETCH_BINS).view(np.int64),
            hashes,
        )
        is_root = level.is_whole_text()
        root_hashes[_find_segment_ids(offsets, level.starts[is_root])] = level.names[
            is_root
        ]
    bins = np.where(
        min_hashes == empty_bin, 0, min_hashes // SKETCH_BINS % 0xFFFF + 1
    ).astype(">u2")
    packed = np.hstack(
        [part.view(np.uint8).reshape(len(texts), -1) for part in (root_hashes, bins)]
    )
    return [row.tobytes().hex() for row in packed]


def likeness_of(one: pa.Array, other: pa.Array) -> pa.Array:
    sketch_start = _NAME_DIGITS // _BIN_DIGITS
    left, right = (
        bytes_of(column)[0]
        .view(np.uint32)
        .reshape(-1, sketch_start + SKETCH_BINS)[:, sketch_start:]
        for column in (one, other)
    )
    empty_bin = int.from_bytes(b"0" * _BIN_DIGITS)
    num_used_bins = ((left != empty_bin) | (right != empty_bin)).sum(1)
    return pa.array(1 - (left != right).sum(1) / np.maximum(num_used_bins, 1))


def _compute_batch_signatures(batch: pa.RecordBatch, min_chars: int) -> Columns:
    offsets = _get_char_offsets(batch["text"])
    chunks = [np.zeros((4, 0), np.int64)]
    for height, level in enumerate(parse(batch["text"])):
        eligible = np.flatnonzero(level.ends - level.starts >= min_chars)
        hashes = level.names[eligible].view(np.int64)
        chunks.append(
            [
                np.full(len(eligible), height),
                level.starts[eligible],
                level.ends[eligible],
                hashes,
            ]
        )
    heights, starts, ends, hashes = np.hstack(chunks)
    text_ids = _find_segment_ids(offsets, starts)
    text_starts = offsets[text_ids]
    return (
        batch["doc_id"].take(text_ids),
        heights,
        starts - text_starts,
        ends - text_starts,
        hashes,
    )


def _get_char_offsets(texts: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def _find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1
