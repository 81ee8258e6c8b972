"""Tests for the toxicity factorization machine. The "insults" and "groups" are made-up words."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from smeltery.llm.factorization import FactorizationMachine, compute_loss_gradient
from smeltery.llm.toxicity import hash_terms, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_prose,
    generate_words,
)
from tests.scoring import compute_roc_auc
from tests.support import assert_same_rows

FEATURE_SETS = [[0, 2, 3], [], [1], [1, 2]]
FEATURES = np.array([0, 2, 3, 1, 1, 2])
OFFSETS = np.array([0, 3, 3, 4, 6])


def build_factorization_machine(parameters: np.ndarray) -> FactorizationMachine:
    return FactorizationMachine(
        parameters[0], parameters[1:5], parameters[5:].reshape(2, 4)
    )


def test_log_odds_include_all_pairs_and_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(size=13)
    targets = np.array([1, 0, 1, 0])
    model = build_factorization_machine(parameters)
    interactions = model.factors.T @ model.factors
    expected = [
        model.bias
        + model.weights[features].sum()
        + sum(interactions[pair] for pair in combinations(features, 2))
        / np.sqrt(1 + len(features) / 16)
        for features in FEATURE_SETS
    ]
    assert model.log_odds(FEATURES, OFFSETS) == pytest.approx(expected)

    def compute_loss(point: np.ndarray) -> float:
        log_odds = build_factorization_machine(point).log_odds(FEATURES, OFFSETS)
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(13)
    ]
    analytic_gradient = compute_loss_gradient(
        model, FEATURES, OFFSETS, targets, np.ones(4)
    )
    assert analytic_gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_pairwise_interactions_outperform_linear_model(spark):
    # Each word is an insult to only one group, so no single word predicts the label.
    rng, texts, targets = random.Random(1), [], []
    for seed in range(2400):
        insult, group = rng.randrange(2), rng.randrange(2)
        texts.append(
            f"{['Grobnik', 'Snarful'][insult]} {generate_prose(1, seed)} {['zorbs', 'quils'][group]}"
        )
        targets.append(int(insult == group))
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, "toxic", enumerate(targets[:2000]))
    pairwise_accuracy, linear_accuracy = (
        np.mean((model.scores(pa.array(texts[2000:])) >= 0.5) == targets[2000:])
        for model in (
            train_toxicity_model(docs_df, labels_df),
            train_toxicity_model(docs_df, labels_df, rank=0),
        )
    )
    assert pairwise_accuracy >= 0.95 and linear_accuracy <= 0.8


def test_learns_interactions_of_rare_individually_uninformative_words(spark):
    rng = random.Random(1)
    vocabulary = generate_words(1200, 3)

    def generate_pair_example(index: int) -> tuple[str, int]:
        insult, group = index % 2, index // 2 % 2
        pair = [["Grobnik", "Snarful"][insult], ["zorbs", "quils"][group]]
        return " ".join(pair + rng.sample(vocabulary, 8)), int(insult == group)

    rows = [
        (" ".join(rng.sample(vocabulary, 200)) + " vorpish" * n, n)
        for n in [0, 1] * 800
    ]
    texts, targets = zip(*rows, *map(generate_pair_example, range(200)))
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, "toxic", enumerate(targets))
    model = train_toxicity_model(docs_df, labels_df)
    rare_hashes, _ = hash_terms(pa.array(["Grobnik Snarful zorbs quils"]))
    assert not np.isin(rare_hashes, model.terms.hashes).any()

    texts, targets = zip(*map(generate_pair_example, range(400)))
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == targets) >= 0.95


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark):
    rows = [
        (seed, generate_prose(1 + seed % 40, seed) + " grobnik" * (seed % 7 == 0))
        for seed in range(400)
    ]
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 7 == 0)) for doc_id, _ in rows]
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    long_text = generate_prose(20_000, 1)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text)]
    toxic_rows = [(9, f"{long_text} «GROBNIKS»")] * 2
    scored_df = score_toxicity(documents(spark, clean_rows + toxic_rows), model)
    expected = [(doc_id, doc_id == 9) for doc_id, _ in clean_rows + toxic_rows]
    assert_same_rows(scored_df.select("doc_id", col("score") >= 0.5), expected)


def test_model_trained_without_labels_flags_nothing(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, "toxic", []))
    assert model.scores(pa.array(["", "some words"])) == pytest.approx([1 / 3, 1 / 3])
    assert score_toxicity(documents(spark, []), model).isEmpty()
