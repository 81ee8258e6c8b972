"""Tests for nearest neighbour search, checked against exact pairwise similarities."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType
from smeltery.llm.neighbours import (
    CONFIDENCE,
    build_index,
    encode,
    find_nearest_neighbours,
    rotation,
)
from smeltery.operators.rows import create_small_df
from smeltery.scratch import materialize
from smeltery.warehouse.table import BIGINT, DOUBLE
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows


def search(spark, rows, k: int, block_components: int):
    embeddings_df = add_conflicting_columns(
        create_small_df(spark, {"vec_id": BIGINT, "embedding": ArrayType(DOUBLE)}, rows)
    )
    index_df = materialize(build_index(embeddings_df, block_components))
    return find_nearest_neighbours(
        index_df, embeddings_df, k, block_components=block_components
    )


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroid, codes, scales, errors = encode(vectors)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    queries = vectors[:100]
    estimates = (
        queries @ rotation(64) @ signs.T * scales + (queries @ centroid)[:, None]
    )
    residuals = queries @ vectors.T - estimates
    assert (
        codes.shape == (2000, 32)
        and abs(residuals.mean()) < 1e-3
        and errors.max() < 0.06
    )
    assert (residuals > CONFIDENCE * errors).mean() < 0.003


@pytest.mark.parametrize("block_components", [4, 1000])
def test_handles_ties_invalid_vectors_and_mixed_dimensions(shuffling, block_components):
    valid_rows = [
        (4, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-320, 0.0]),
        *[(1, [-3.0, 4.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    mixed_dimension_rows = [
        (5, [1.0, 0.0, 0.0]),
        (6, [0.0, 2.0, 0.0]),
        (7, [1.0]),
        (None, [1.0, 0.0]),
    ]
    expected = {
        1: [(2, -0.6), (3, -0.6)],
        2: [(3, 1.0), (4, 1.0)],
        3: [(2, 1.0), (4, 1.0)],
        4: [(2, 1.0), (3, 1.0)],
        5: [(6, 0.0)],
        6: [(5, 0.0)],
    }
    assert_same_rows(
        search(
            shuffling,
            [*valid_rows, *enumerate(invalid_vectors, 10), *mixed_dimension_rows],
            2,
            block_components,
        ),
        [
            (query_id, rank, *neighbour)
            for query_id in expected
            for rank, neighbour in enumerate(expected[query_id], 1)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert search(spark, [], 5, 1000).isEmpty()
