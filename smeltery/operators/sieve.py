"""Bloom filter joins that match a large table against many keys without shuffling all of it.

A key set too large to broadcast is hashed into a Bloom filter, stored as a table of 64-bit words
and sized to fit Spark's broadcast threshold. The filter yields every matching row plus a few false
positives. Only these candidates are joined to the keys, so results are exact. Key comparisons are
null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from smeltery.operators.joins import lookup
from smeltery.operators.sizing import get_broadcast_threshold, can_broadcast

BYTES_PER_WORD = 24
BITS_PER_KEY = 3


class Sieve:
    """A Bloom filter defined by SQL expressions.

    `word` is a key's word index, `bits` is its bit mask within that word, and `caught` tests
    whether all of those bits are set in the word's `_bits` column.
    """

    def __init__(self, on: Sequence[str], num_words: int):
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
        bit_positions = (
            f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(BITS_PER_KEY)
        )
        self.word = f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {num_words})"
        self.bits = " | ".join(
            f"shiftleft(1L, {position})" for position in bit_positions
        )
        self.caught = f"((({self.bits}) & ~coalesce(_bits, 0L)) = 0)"

    @classmethod
    def of(cls, keys: DataFrame, on: Sequence[str]) -> "Sieve | None":
        """Create a filter, or return None if `keys` can be broadcast or broadcasting is disabled."""
        num_words = get_broadcast_threshold(keys) // BYTES_PER_WORD
        return cls(on, num_words) if num_words > 0 and not can_broadcast(keys) else None

    def sift(self, df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that might match `keys` and rows that definitely do not."""
        word_index = expr(self.word)
        might_match = expr(self.caught)
        filter_df = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(expr(self.bits)).alias("_bits")
        )
        probed_df = df.join(broadcast(filter_df), word_index == col("_word"), "left")
        return tuple(
            probed_df.filter(condition).select(*df.columns)
            for condition in (might_match, ~might_match)
        )


def bloom_semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on the `on` columns."""
    if bloom_filter := Sieve.of(keys, on):
        df, _ = bloom_filter.sift(df, keys)
    return lookup(df, keys, on, "left_semi", nulls_match=True)


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return the rows of `df` with no match in `keys` on the `on` columns that satisfies `where`."""
    if bloom_filter := Sieve.of(keys, on):
        candidate_df, unmatched_df = bloom_filter.sift(df, keys)
        return unmatched_df.union(
            lookup(candidate_df, keys, on, "left_anti", where, nulls_match=True)
        )
    return lookup(df, keys, on, "left_anti", where, nulls_match=True)
