"""Tests for Sainte-Lague apportionment and data mixing.

Apportionment is checked against sequential seat allocation, and mixes against hand-computed targets.
"""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, when

from smeltery.llm.mixing import (
    build_mixed_documents,
    plan_mix,
    apportion_sainte_lague,
    cycle_weights,
)
from smeltery.operators.rows import create_small_df
from smeltery.warehouse.table import BIGINT
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows


def test_apportionment_assigns_seats_by_highest_quotient(spark):
    rng, rows, expected = random.Random(1), [], []
    for house in range(60):
        votes = [1, *rng.choices([0, 1, 3, 3, 5, 40, 999], k=rng.randrange(12))]
        total_seats, seats = rng.choice([0, 1, 2, 7, 200]), [0] * len(votes)
        for _ in range(total_seats):
            quotients = [
                Fraction(vote_count, 2 * seat_count + 1)
                for vote_count, seat_count in zip(votes, seats)
            ]
            seats[quotients.index(max(quotients))] += 1
        rows += [
            (house, party, vote_count, total_seats)
            for party, vote_count in enumerate(votes)
        ]
        expected += [
            (house, party, seat_count) for party, seat_count in enumerate(seats)
        ]
    columns = dict.fromkeys(["house", "party", "votes", "house_seats"], BIGINT)
    result_df = apportion_sainte_lague(
        create_small_df(spark, columns, rows), ["house"], "party"
    )
    assert_same_rows(result_df.select("house", "party", "seats"), expected)


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, shuffling
):
    # A budget of 6,600 words is split 3:1:2:3. Source B hits its cap, then the null source does,
    # leaving 4,600 words for a and é.
    sources = {
        "B": (200, 400),
        "a": (1600, 4600 / 3),
        "é": (1800, 9200 / 3),
        None: (800, 1600),
    }
    rows = [
        (source, i) for source, (size, _) in sources.items() for i in range(size // 20)
    ]
    rows = [
        (doc_id, " ".join(generate_words(20, doc_id)), row[0])
        for doc_id, row in enumerate(rows)
    ]
    options = {
        "volume": 1.5,
        "carry": ["doc_id", "source"],
        "block_words": 4,
        "shard_words": 400,
    }
    plan, repartitioned_plan = (
        plan_mix(
            documents(session, input_rows), cycle_weights(3, 1, 2), **options
        ).collect()
        for session, input_rows in ((spark, rows), (shuffling, rows[::-1]))
    )
    assert_same_rows(plan, repartitioned_plan)
    for source, (size, target) in sources.items():
        source_rows = [row for row in plan if row.doc.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=4)
    assert all(row.taken == 20 * row.copies + row.excerpt_words <= 40 for row in plan)


def test_mixed_word_counts_match_plan_for_edge_case_rows(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, " ".join(generate_words(50_000, 1)), "long"),
        *[(7, "a b c", None)] * 40,
        (8, "x", "off"),
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(
        docs_df, when(~col("source").eqNullSafe("off"), 1), volume=0.5, block_words=1
    )
    plan_rows = plan_df.collect()
    mixed_df = build_mixed_documents(plan_df)
    assert len(plan_rows) == len(rows) and mixed_df.dtypes == docs_df.dtypes
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_rows:
        planned_counts[row.doc.source] += row.taken
    for row in mixed_df.collect():
        actual_counts[row.source] += len(row.text.encode().split())
        assert any(text and row.text in text for _, text, _ in rows)
    assert actual_counts == planned_counts
    assert (
        planned_counts[None] == 240
        and planned_counts["off"] == 0
        and 0 < planned_counts["long"] < 50_000
    )
