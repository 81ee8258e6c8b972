"""Tests for the conditional random field (CRF) and the quality classifier.

The CRF is checked against brute-force enumeration of labellings, and the classifier on held-out data.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from smeltery.llm.crf import ChainModel, negative_log_likelihood
from smeltery.llm.labelled import sample_labelled_docs
from smeltery.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, labels, generate_prose
from tests.support import assert_same_rows

OFFSETS = np.array([0, 1, 5, 5, 7])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_prose(20, seed) if seed % 4 else junk(10, seed) for seed in range(160)
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(160)]
    return train_quality_model(
        documents(spark, enumerate(texts)), labels(spark, "quality", label_rows)
    )


def test_crf_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(7, 2))
    parameters = rng.normal(size=8)
    crf = ChainModel.of(parameters)
    labellings = np.array(list(product([0, 1], repeat=7)))
    agreements = sum(labellings[:, i] == labellings[:, i - 1] for i in (2, 3, 4, 6))
    weights = np.exp(
        labellings @ crf.evidence(features, OFFSETS) + crf.stickiness * agreements
    )
    probabilities = weights / weights.sum()
    assert crf.marginals(features, OFFSETS) == pytest.approx(probabilities @ labellings)

    def loss_and_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        return negative_log_likelihood(theta, features, labellings[45], OFFSETS)

    assert loss_and_gradient(parameters)[0] == pytest.approx(-np.log(probabilities[45]))
    central_differences = [
        loss_and_gradient(parameters + step)[0]
        - loss_and_gradient(parameters - step)[0]
        for step in 1e-6 * np.eye(8)
    ]
    assert loss_and_gradient(parameters)[1] == pytest.approx(
        np.array(central_differences) / 2e-6, abs=1e-6
    )


def test_score_is_length_weighted_and_short_lines_depend_on_context(model):
    good_text = generate_prose(40, 1000)
    bad_text = junk(12, 1000)
    texts = [
        f"{good_text}\n{bad_text}",
        f"{good_text}\nso\n{good_text}",
        f"{bad_text}\nso\n{bad_text}",
    ]
    scores, line_scores = model.judge(pa.array(texts))
    good_bytes, bad_bytes = (
        len("".join(text.split())) for text in (good_text, bad_text)
    )
    assert scores[0] == pytest.approx(good_bytes / (good_bytes + bad_bytes), abs=0.05)
    good_context_score, bad_context_score = (
        line_scores[i][texts[i].split("\n").index("so")].as_py() for i in (1, 2)
    )
    assert good_context_score > bad_context_score + 0.3


def test_high_quality_single_sentences_pass_threshold(model):
    scores, _ = model.judge(
        pa.array([generate_prose(1, seed) for seed in range(2000, 2100)])
    )
    assert scores.min() >= 0.7


def test_scores_edge_case_rows_and_filters_out_low_quality(spark, model):
    high_quality_rows = [
        (None, generate_prose(5, 1001)),
        *[(20, generate_prose(20_000, 1002))] * 2,
    ]
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (21, junk(5, 1003)), *high_quality_rows]
    )
    scores = score_quality(docs_df, model).select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) + 4 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in range(4)] == [0, 0, 0, 0]
    filtered_df = filter_by_quality_score(docs_df, model).filter(
        "doc_id IS NULL OR doc_id NOT BETWEEN 4 AND 7"
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), high_quality_rows)


def test_score_is_neutral_without_usable_labels(spark):
    docs_df = documents(spark, [(1, generate_prose(3, 1))])
    model = train_quality_model(
        docs_df, labels(spark, "quality", [(1, None), (None, 1), (2, 0)])
    )
    assert_same_rows(score_quality(docs_df, model).select("score"), [(0.5,)])


def test_sample_respects_limits_and_deduplicates_texts(spark):
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id % 20:05}") for doc_id in range(60)]
    )
    labels_df = labels(
        spark, "quality", [(doc_id, int(doc_id < 40)) for doc_id in range(60)]
    )
    for max_documents, max_bytes, expected_count in [
        (99, 999, 20),
        (5, 999, 5),
        (99, 35, 3),
    ]:
        sample_df = sample_labelled_docs(
            docs_df, labels_df, "quality", max_documents, max_bytes
        )
        assert [row.label for row in sample_df.collect()] == [1] * expected_count
