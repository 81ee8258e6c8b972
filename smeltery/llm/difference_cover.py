"""DC3 suffix sorting, using the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of positive `symbols`, sorted by each suffix's first `depth` symbols.

    The sample consists of the suffixes starting at 1 or 2 modulo 3. Their leading triples are
    sorted and ranked. If the ranks are not unique, the rank string is sorted recursively to a third
    of the depth. The non-sample suffixes are then merged in.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(4, np.int64)])
    alphabet_size = int(padded.max()) + 1
    base = max(alphabet_size, size + 1)
    pairs = padded[:-1] * alphabet_size + padded[1:]
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The mod-1 group always ends in a padded triple, which separates it from the mod-2 group.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * alphabet_size + padded[sample + 2]
    order = _radix_argsort(triples)
    if depth > 3:
        sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
        if sorted_ranks[-1] < len(sample):
            ranks = np.empty_like(sorted_ranks)
            ranks[order] = sorted_ranks
            order = build_suffix_array(ranks, -(-depth // 3))
    num_sentinels = int(size % 3 == 1)
    return _merge_non_sample_suffixes(
        sample[order[num_sentinels:]], padded[:size], pairs[:size], base
    )


def _merge_non_sample_suffixes(
    sample: np.ndarray, symbols: np.ndarray, pairs: np.ndarray, base: int
) -> np.ndarray:
    """Merge the suffixes starting at multiples of 3 into the sorted `sample`.

    Advancing a mod-0 and a mod-1 suffix by one position puts both in the sample; a mod-0 and a
    mod-2 suffix need two positions. Each comparison therefore takes one or two symbols and a rank.
    """
    size = len(symbols)
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    one_step_keys = symbols * base + rank[1:-1]
    two_step_keys = pairs * base + rank[2:]
    mod0 = _sort_preceding_suffixes(sample, 0, symbols)
    mod1 = _sort_preceding_suffixes(sample, 1, symbols)
    mod2 = _sort_preceding_suffixes(mod0[mod0 > 0], 2, symbols)
    insertion_points = np.searchsorted(one_step_keys[mod1], one_step_keys[mod0])
    insertion_points += np.searchsorted(two_step_keys[mod2], two_step_keys[mod0])
    # The two sort keys may order suffixes differently when they tie to the full depth.
    positions = np.maximum.accumulate(insertion_points) + np.arange(len(mod0))
    merged = np.full(size, -1)
    merged[positions] = mod0
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _sort_preceding_suffixes(
    suffixes: np.ndarray, residue: int, symbols: np.ndarray
) -> np.ndarray:
    """Sort suffixes at `residue` modulo 3 by first symbol, then successor's order in `suffixes`."""
    starts = np.append(len(symbols), suffixes) - 1
    starts = starts.compress(starts - starts // 3 * 3 == residue)
    return starts[_radix_argsort(symbols[starts])]


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative `keys` by 16-bit digits, which NumPy counting-sorts."""
    shifts = range(0, int(keys.max(initial=1)).bit_length(), 16)
    return np.lexsort([(keys >> shift).astype(np.uint16) for shift in shifts])


def shares_prefix_with_neighbour(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the sorted `suffixes` that share a `length`-symbol prefix with a neighbour."""
    prefixes = sliding_window_view(data, length)
    matches_previous = np.zeros(len(suffixes) + 1, bool)
    batch_size = max(1, _COMPARISON_BATCH_SIZE // length)
    for start in range(0, len(suffixes), batch_size):
        batch = prefixes[suffixes[start : start + batch_size + 1]]
        matches_previous[start + 1 : start + len(batch)] = (
            batch[1:] == batch[:-1]
        ).all(axis=1)
    return matches_previous[:-1] | matches_previous[1:]
