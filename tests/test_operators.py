"""Compare the operators with naive implementations, using low thresholds to run every code path."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lead, lit, spark_partition_id

from smeltery.operators.asof import join_as_of
from smeltery.operators.components import connected_components
from smeltery.operators.joins import (
    left_join_all,
    lookup,
    salted_lookup,
    salted_lookups,
)
from smeltery.operators.ordering import number_rows, rank_with_running_total
from smeltery.operators.quantiles import exact_quantiles
from smeltery.operators.rows import create_small_df
from smeltery.operators.tiles import expand_member_pairs
from smeltery.operators.versions import close_intervals
from smeltery.session import clone_session
from smeltery.warehouse.table import BIGINT, DATE, TEXT
from tests.support import assert_same_rows, get_executed_plan, count_shuffled_rows


@pytest.fixture
def chance():
    return random.Random(3)


def create_bigint_df(spark, column_names: str, rows):
    return create_small_df(spark, dict.fromkeys(column_names.split(), BIGINT), rows)


def test_rows_are_numbered_in_order_without_gaps(shuffling, chance):
    values = [chance.choice([None, 7, 7, chance.randrange(500)]) for _ in range(2000)]
    df = create_bigint_df(shuffling, "value", [(value,) for value in values])
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    assert_same_rows(
        number_rows(df, "key", ["value"], after=10), enumerate(sorted_values, start=11)
    )


def test_running_totals_accumulate_across_partitions(shuffling, chance):
    amounts = [chance.randrange(-50, 2**40) for _ in range(500)]
    df = create_bigint_df(shuffling, "id amount", enumerate(amounts))
    expected = [
        (i, amount, i + 1, running_total, sum(amounts))
        for i, (amount, running_total) in enumerate(zip(amounts, accumulate(amounts)))
    ]
    assert_same_rows(rank_with_running_total(df, ["id"], "amount"), expected)


def test_close_intervals_matches_lead_window_per_key(shuffling, chance):
    dates = [None, *(date(2024, 2, 27) + timedelta(offset) for offset in (0, 1, 5))]
    keys = ["hot"] * 8 + ["b", None]
    versions = [(chance.choice(keys), chance.choice(dates), n) for n in range(900)]
    df = create_small_df(
        shuffling, {"key": TEXT, "start": DATE, "id": BIGINT}, versions * 2
    )
    next_start = lead("start").over(Window.partitionBy("key").orderBy("start", "id"))
    assert_same_rows(
        close_intervals(df, "key", "start", ["id"], "end"),
        df.withColumn("end", date_sub(next_start, 1)),
    )


def test_left_join_all_salts_skewed_keys_without_losing_or_adding_rows(shuffling):
    session = clone_session(shuffling, {"spark.sql.files.maxPartitionBytes": "1000"})
    df = create_bigint_df(
        session, "key row", [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (None, 5)]
    )
    skewed_rows = [(1, n) for n in range(200)] + [(2, 0)] * 50 + [(None, 0)] * 50
    details_df = create_bigint_df(session, "key detail", [*skewed_rows, (3, None)])
    assert_same_rows(
        left_join_all(df, [details_df], "key", matches_per_share=10),
        df.join(details_df, "key", "left"),
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(shuffling):
    session = clone_session(
        shuffling,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 1, id) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))
    totals_df = (
        lookup(df, lookup_df, "key").groupBy("key").agg(F.sum(col("id") - col("first")))
    )
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(shuffling, how):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = shuffling.range(500, numPartitions=7).selectExpr(key_expr, "id")
    lookup_df = create_bigint_df(
        shuffling, "key detail", [(1, 10), (1, 11), (3, 30), (None, 0)]
    )
    assert_same_rows(
        salted_lookup(df, lookup_df, "key", how, rows_per_task=20),
        df.join(lookup_df, "key", how),
    )


def test_salted_lookups_with_shared_sample_match_plain_joins(shuffling):
    key_exprs = (
        "if(id % 3 = 0, 1, id) AS key",
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN id END AS code",
    )
    df = shuffling.range(500, numPartitions=7).selectExpr(*key_exprs, "id")
    details_df = create_bigint_df(
        shuffling, "key detail", [(1, 10), (1, 11), (2, 20), (None, 0)]
    )
    labels_df = create_bigint_df(
        shuffling, "code label", [(7, 70), (7, 71), (5, 50), (None, 0)]
    )
    joined_df = salted_lookups(
        df, {"key": details_df, "code": labels_df}, rows_per_task=20
    )
    expected_df = df.join(details_df, "key", "left").join(labels_df, "code", "left")
    assert_same_rows(joined_df, expected_df.select(*joined_df.columns))


def test_salted_lookups_avoid_shuffling_frequent_keys_of_large_tables(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"})
    key_exprs = (
        "CASE id % 20 WHEN 0 THEN id DIV 9 WHEN 1 THEN NULL ELSE id % 7 - 1 END AS key",
        "'P' || if(id % 11 = 0, id DIV 11, id % 5) AS code",
    )
    df = session.range(40_000, numPartitions=2).selectExpr(*key_exprs, "id")
    ids_df = session.range(3002, numPartitions=1)
    details_df = ids_df.selectExpr(
        "id % 3000 AS key", "nullif(id, 2) AS detail", "-id AS other"
    )
    labels_df = ids_df.selectExpr("'P' || (id % 3001) AS code", "id AS label")
    joined_df = salted_lookups(df, {"key": details_df, "code": labels_df})
    assert count_shuffled_rows(joined_df) < 40_000 / 2
    expected_df = df.join(details_df, "key", "left").join(labels_df, "code", "left")
    assert_same_rows(
        joined_df, expected_df.select("key", "code", "id", "detail", "other", "label")
    )


def test_salting_spreads_hot_key_without_adaptive_execution(shuffling):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    session = clone_session(shuffling, conf)
    df = session.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 1, id) AS id"
    )
    lookup_df = session.range(90_000).withColumn("detail", lit("x"))
    joined_df = salted_lookup(df, lookup_df, "id", rows_per_task=10_000)
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("detail")).collect()
    )
    assert max(count for _, count in partition_sizes) < 9_000


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize("versions_per_page", [3, 1000])
def test_as_of_join_selects_effective_version(shuffling, chance, versions_per_page):
    def make_dated_rows(count: int) -> list[tuple]:
        dates = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(60))]
        keys = ["hot"] * 9 + ["b", None]
        return [(chance.choice(keys), chance.choice(dates), n) for n in range(count)]

    def get_effective_version(key, as_of):
        candidates = [
            (start, n)
            for k, start, n in versions
            if key and k == key and as_of and start
        ]
        return max(
            (version for version in candidates if version[0] <= as_of),
            default=(None, None),
        )[1]

    rows = make_dated_rows(300) + [("unsold", date(2024, 5, 1), 0)]
    versions = make_dated_rows(50)
    joined_df = join_as_of(
        create_small_df(shuffling, {"key": TEXT, "day": DATE, "row": BIGINT}, rows),
        create_small_df(
            shuffling, {"key": TEXT, "start": DATE, "version": BIGINT}, versions
        ),
        "key",
        "day",
        "start",
        versions_per_page,
    )
    assert_same_rows(
        joined_df, [(*row, get_effective_version(*row[:2])) for row in rows]
    )


def test_quantiles_are_exact_across_buckets(shuffling, chance):
    groups = {
        1: [chance.randrange(-(2**20), 2**20) for _ in range(501)] + [0] * 300,
        2: [2**62],
        3: [5, 6],
    }
    quantiles = {
        "low": Fraction(1, 10),
        "median": Fraction(1, 2),
        "high": Fraction(99, 100),
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    expected = [
        (group, len(values), min(values), max(values))
        + tuple(sorted(values)[ceil(q * len(values)) - 1] for q in quantiles.values())
        for group, values in groups.items()
    ]
    result_df = exact_quantiles(
        create_bigint_df(shuffling, "group value", rows), ["group"], "value", quantiles
    )
    assert_same_rows(result_df, expected)


def test_connected_components_of_chain_star_and_ring_graphs(shuffling, chance):
    nodes = chance.sample(range(-(2**61), 2**61), 700)
    chain = nodes[:400]
    star = nodes[400:680]
    ring = nodes[680:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star * 2),
        *pairwise([*ring, ring[0]]),
        (5, 5),
        (6, None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_same_rows(
        connected_components(create_bigint_df(shuffling, "a b", edges)),
        [(node, root) for node, root in expected if node != root],
    )


def test_member_pairs_are_not_duplicated_across_tiles(shuffling):
    groups = {1: range(30), 2: range(100, 111), 3: [50], 4: [60, 61]}
    members = [
        (group, member) for group, member_ids in groups.items() for member in member_ids
    ]
    group_pairs_df = create_bigint_df(
        shuffling, "group_a group_b tag", [(1, 1, 7), (2, 1, 8), (3, 3, 9)]
    )
    assert_same_rows(
        expand_member_pairs(
            create_bigint_df(shuffling, "group member", members),
            group_pairs_df,
            members_per_tile=4,
        ),
        [(*pair, 7) for pair in combinations(groups[1], 2)]
        + [(*pair, 8) for pair in product(groups[1], groups[2])],
    )
