"""Tests for locally consistent parsing and the fingerprints derived from it."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from smeltery.llm.fingerprints import (
    fingerprint,
    fingerprints_of,
    fingerprint_similarity,
    likeness_of,
    parse,
    compute_phrase_signatures,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, generate_words
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab😀", max_size=200), min_size=1, max_size=5))
def test_signatures_are_collision_free_and_fingerprints_are_batch_independent(texts):
    concatenated = "".join(texts)
    phrase_by_signature = {}
    for level in parse(pa.array(texts)):
        for signature, start, end in zip(level.names, level.starts, level.ends):
            assert (
                phrase_by_signature.setdefault(signature, concatenated[start:end])
                == concatenated[start:end]
            )
    batch_fingerprints = fingerprints_of(pa.array(texts))
    assert batch_fingerprints == [
        fingerprints_of(pa.array([text]))[0] for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


def test_interior_phrases_are_shift_invariant(spark):
    passage = generate_prose(100, 1)
    rows = [
        (shift, generate_prose(40, shift)[:shift] + passage + generate_prose(3, shift))
        for shift in range(2, 40)
    ]
    docs_df = documents(spark, [*rows, *((None, text) for text in EDGE_CASE_TEXTS)])
    interior_phrases = {shift: set() for shift, _ in rows}
    for shift, level, start, end, signature in (
        compute_phrase_signatures(docs_df, 16).dropna().collect()
    ):
        if level <= 4 and start - shift >= 800 and end - shift <= len(passage) - 400:
            interior_phrases[shift].add((level, start - shift, end - shift, signature))
    assert len(interior_phrases[2]) > 100 and all(
        phrases == interior_phrases[2] for phrases in interior_phrases.values()
    )


def test_similarity_increases_with_text_overlap():
    text, other_text = (" ".join(generate_words(2000, seed)) for seed in (1, 2))
    variants = [
        text[: len(text) * quarters // 4]
        + other_text[len(other_text) * quarters // 4 :]
        for quarters in range(5)
    ]
    fingerprints = fingerprints_of(pa.array([*variants, f"shifted {text}"]))
    *scores, shifted_score = likeness_of(
        pa.array(fingerprints), pa.array([fingerprints[4]] * 6)
    ).to_pylist()
    assert (
        scores == sorted(scores)
        and scores[0] == 0
        and scores[4] == 1
        and shifted_score > 0.9
    )


def test_fingerprint_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(30_000, 1), "a"]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint("text").alias("own")
    )
    result_df = fingerprints_df.select(
        "*",
        fingerprint_similarity("own", "own"),
        fingerprint_similarity("own", lit(None)),
    )
    expected = fingerprints_of(pa.array([text or "" for text in texts]))
    assert expected[0] == "0" * 272
    assert_same_rows(
        result_df,
        [
            (doc_id, expected[doc_id], 1.0, float(not text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert documents(spark, []).select(fingerprint("text")).isEmpty()
