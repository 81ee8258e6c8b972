"""Vectorized word tokenization and 64-bit hashing. Hashes are stable across machines and runs."""

from typing import NamedTuple

import numpy as np

from smeltery.llm.arrays import lengths_to_offsets, ranges, segment_sums

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte ranges of words; `offsets` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection with full avalanche, to unsigned 64-bit `values`."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, a tab or a line break (U+000A to U+000D)."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def find_words(word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the maximal runs of bytes set in `word_mask`, split at text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range, reading it in 8-byte blocks."""
    windows = _uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * ranges(1, counts)
    remaining = np.repeat(lengths[long_spans], counts) - block_offsets
    blocks = (
        windows[np.repeat(starts[long_spans], counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(blocks) + block_offsets.view(np.uint64)), lengths_to_offsets(counts)
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` bytes, growing the hashed window by doubling."""
    hashed_width = min(width, 8)
    hashes = mix64(
        _uint64_windows(data)[: max(len(data) - hashed_width + 1, 0)]
        & _LOW_BYTE_MASKS[hashed_width]
    )
    return _extend_hashes_by_doubling(hashes, hashed_width, width)


def word_gram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words."""
    return _extend_hashes_by_doubling(word_hashes, 1, width)


def _extend_hashes_by_doubling(
    hashes: np.ndarray, hashed_width: int, width: int
) -> np.ndarray:
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes = combined
        hashed_width = hashed_width + step
    return hashes


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including `len(data)`, as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
