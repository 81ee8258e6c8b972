"""Tests for suffix sorting and repeated-substring removal against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import repeats
from smeltery.llm.arrays import merge_ranges
from smeltery.llm.difference_cover import build_suffix_array
from smeltery.llm.repeats import remove_repeated_substrings
from smeltery.operators.joins import lookup
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, generate_words
from tests.support import assert_same_rows


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    ngrams = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    expected = []
    for (doc_id, _), text, doc_ngrams in zip(rows, texts, ngrams):
        spans = merge_ranges(
            (i, i + length) for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1
        )
        removed_offsets = {i for span in spans for i in range(*span)}
        deduplicated = bytes(
            byte for i, byte in enumerate(text) if i not in removed_offsets
        )
        expected.append((doc_id, len(text), spans, deduplicated))
    return expected


def brute_force_passages(rows: list[tuple], length: int) -> list[list[tuple]]:
    tokenized_docs = [
        list(re.finditer(rb"\S+", (text or "").encode())) for _, text in rows
    ]
    ngrams = [
        [
            tuple(word[0] for word in words[i : i + length])
            for i in range(len(words) - length + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    expected = []
    for words, doc_ngrams in zip(tokenized_docs, ngrams):
        spans = merge_ranges(
            (i, i + length) for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1
        )
        expected.append(
            [(words[a].start(), words[b - 1].end(), b - a) for a, b in spans]
        )
    return expected


@pytest.fixture
def placed_ranges(monkeypatch) -> list[int]:
    """Record the row count of each join that maps piece ranges back to their source texts."""
    row_counts = []

    def lookup_spy(rows, table, on, *how):
        joined_df = lookup(rows, table, on, *how)
        if on == "piece":
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(repeats, "lookup", lookup_spy)
    return row_counts


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(1, 3), max_size=90), st.integers(1, 4), st.integers(1, 400))
def test_suffix_array_is_sorted_to_requested_depth(symbols, repetitions, depth):
    symbols *= repetitions
    suffix_array = build_suffix_array(np.array(symbols, np.int64), depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


def test_suffix_array_handles_symbols_too_large_to_pack_as_triples():
    symbols = random.Random(1).choices([1, 2**29, 2**30], k=200)
    expected = sorted(range(200), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols), 200).tolist() == expected


@pytest.mark.parametrize(("length", "anchor_bytes"), [(12, 1 << 19), (40, 60)])
def test_removes_exactly_the_repeated_bytes_even_with_hot_anchors(
    shuffling, length, anchor_bytes
):
    rng = random.Random(3)
    passage = generate_prose(4, 1)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(60)))

    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(4000, 2),
        passage[:length],
        passage[1:length],
    ]
    texts += [
        generate_noise()
        + passage[rng.randrange(20) : rng.randrange(30, 90)]
        + generate_noise()
        for _ in range(150)
    ]
    rows = [
        *enumerate(texts),
        (None, generate_prose(3, 3)),
        (5, generate_prose(3, 4)),
        *[(-1, generate_prose(3, 5))] * 2,
    ]
    result_df = remove_repeated_substrings(
        documents(shuffling, rows), length, anchor_bytes
    )
    assert_same_rows(result_df, brute_force_repeats(rows, length))


def test_join_size_for_skewed_periodic_text_scales_with_period_not_length(
    spark, placed_ranges
):
    # Synthetic spam: one word pair repeated in runs of at least 1,800 bytes.
    rows = [
        (n, f"{generate_prose(2, n)}{'to be ' * (300 + n)}{generate_prose(2, 50 + n)}")
        for n in range(20)
    ]
    result_df = remove_repeated_substrings(documents(spark, rows), anchor_bytes=4096)
    assert_same_rows(result_df, brute_force_repeats(rows, 400))
    assert len(placed_ranges) > 2
    assert sum(placed_ranges) < 30 * len(rows)


def test_ranges_are_joined_once_per_distinct_text(spark, placed_ranges):
    for num_copies in (2, 200):
        rows = list(enumerate([generate_prose(30, 1)] * num_copies))
        assert_same_rows(
            remove_repeated_substrings(documents(spark, rows)),
            brute_force_repeats(rows, 400),
        )
    few_copies_row_count, many_copies_row_count = placed_ranges
    assert many_copies_row_count == few_copies_row_count


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(1, 1 << 19), (9, 1 << 19), (24, 30)]
)
def test_preserves_text_between_runs_with_same_period(spark, length, anchor_bytes):
    rng = random.Random(5)

    def generate_periodic_run() -> str:
        return (rng.choice(["a", "ab", "abcab", "é-long-unit"]) * 99)[
            : rng.randrange(99)
        ]

    texts = [
        "".join(generate_periodic_run() + chr(rng.randrange(65, 600)) for _ in range(5))
        for _ in range(40)
    ]
    texts += [
        "z" * length,
        "z" * length,
        "qr" * length,
        f"{'s' * length}!{'s' * length}",
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeated_substrings(documents(spark, rows), length, anchor_bytes)
    assert_same_rows(result_df, brute_force_repeats(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(1, 1 << 19), (6, 1 << 19), (20, 30)]
)
def test_repeated_passages_match_brute_force(shuffling, length, anchor_bytes):
    rng = random.Random(7)
    passage = generate_words(60, 1)

    def generate_noise() -> list[str]:
        return rng.choices(["a", "A", "é", "a-rather-long-word"], k=rng.randrange(25))

    def generate_text() -> str:
        words = (
            generate_noise()
            + passage[rng.randrange(20) : rng.randrange(20, 60)]
            + generate_noise()
        )
        return "".join(word + rng.choice([" ", " ", "\n", "\t\r\n"]) for word in words)

    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2000, 2),
        *(generate_text() for _ in range(100)),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_prose(5, 3)),
        (5, generate_prose(5, 4)),
        *[(-1, generate_prose(5, 5))] * 2,
    ]
    result_df = remove_repeated_substrings(
        documents(shuffling, rows), anchor_bytes=anchor_bytes, min_words=length
    )
    expected = zip(brute_force_repeats(rows, 400), brute_force_passages(rows, length))
    assert_same_rows(result_df, [(*row, passages) for row, passages in expected])


@pytest.mark.parametrize("texts", [[], [None, " \n"]])
def test_corpus_without_words_has_no_passages(spark, texts):
    result_rows = remove_repeated_substrings(
        documents(spark, enumerate(texts)), min_words=3
    ).collect()
    assert [row.passages for row in result_rows] == [[]] * len(texts)
