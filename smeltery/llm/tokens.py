"""Encode batches of texts as token ids using a vocabulary file from the `tokenizers` library."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from smeltery.llm.arrays import bytes_of, lengths_to_offsets, ranges
from smeltery.llm.hashing import find_words, is_between, is_whitespace, hash_spans

# A worker clears its word cache once it exceeds this many token ids (tens of megabytes).
MAX_CACHED_IDS = 1 << 23

_WORDS_PER_BATCH = 1024


class CachingTokenizer:
    """A tokenizer that can cache the token ids of previously seen words."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets of each text."""
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, self.id_type
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as `encode`, many times faster, using the word cache.

        Requires an uncased vocabulary that drops whitespace and has no tokens that span whitespace
        or the boundary between a letter and a following full stop or comma.
        """
        if len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        data, offsets = bytes_of(self._folded(texts))
        punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        boundaries = np.concatenate(
            [offsets, punct_positions[is_between(data[punct_positions - 1], "a", "z")]]
        )
        starts, ends, _ = find_words(~is_whitespace(data), boundaries)
        hashes, inverse_indices = np.unique(
            hash_spans(data, starts, ends), return_inverse=True
        )

        occurrence_indices = np.empty(len(hashes), np.int64)
        occurrence_indices[inverse_indices] = np.arange(len(inverse_indices))
        is_cache_miss = self._hashes[np.searchsorted(self._hashes, hashes)] != hashes
        if is_cache_miss.any():
            raw_bytes = data.tobytes()
            spans = np.column_stack([starts, ends])[
                occurrence_indices[is_cache_miss]
            ].tolist()
            self._remember(
                hashes[is_cache_miss],
                [raw_bytes[start:end].decode() for start, end in spans],
            )

        cache_indices = np.searchsorted(self._hashes, hashes)
        id_starts = self._firsts[cache_indices][inverse_indices]
        counts = self._counts[cache_indices][inverse_indices]
        ids = self._ids[ranges(id_starts, counts)]
        return ids, lengths_to_offsets(counts)[np.searchsorted(starts, offsets)]

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters, except in texts that may contain a special token."""
        lowercased = pc.ascii_lower(texts)
        raw_bytes = bytes_of(lowercased)[0].tobytes()
        for special_token in (
            token for token in self._specials if token.lower().encode() in raw_bytes
        ):
            lowercased = pc.if_else(
                pc.match_substring(lowercased, special_token.lower()), texts, lowercased
            )
        return lowercased

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, counts = [self._ids], []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            word_batch = words[start : start + _WORDS_PER_BATCH]
            encoded = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.id_type))
            counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        counts = np.concatenate(counts)
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._firsts = np.insert(
            self._firsts,
            insert_positions,
            len(self._ids) + lengths_to_offsets(counts)[:-1],
        )
        self._counts = np.insert(self._counts, insert_positions, counts)
        self._ids = np.concatenate(ids)

    def _forget(self) -> None:
        """Reset the cache. Entries are sorted by hash; a final sentinel keeps lookups in bounds."""
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._firsts, self._counts = np.zeros((2, 1), np.int32)
        self._ids = np.zeros(0, self.id_type)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> CachingTokenizer:
    """Load the tokenizer at `path` and cache it for the lifetime of the Python worker."""
    return CachingTokenizer(path)
