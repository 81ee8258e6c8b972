"""Tests for market basket analysis against brute-force itemset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, floor, lit, spark_partition_id

from smeltery.baskets.itemsets import (
    find_frequent_itemsets,
    generate_candidate_itemsets,
)
from smeltery.baskets.pairs import find_product_pairs
from smeltery.operators.rows import create_small_df
from smeltery.warehouse.table import TEXT
from tests.support import assert_same_rows


def create_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    return create_small_df(spark, {"basket": TEXT, "product": TEXT}, rows)


def count_itemset_support(baskets, size: int) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted(set(basket)), size)
    )


@pytest.mark.parametrize("min_orders", [1, 3])
def test_product_pairs_are_exact_with_many_bulk_orders(shuffling, min_orders):
    rng = random.Random(2)
    products = [f"P{i}" for i in range(70)]
    baskets = [
        rng.choices(products, k=size)
        for size in [1, 2, 4, 6] * 25 + [7, 12, 30, 90] * 2
    ]
    support = Counter(product for basket in baskets for product in set(basket))
    expected = [
        (
            a,
            b,
            n,
            support[a],
            support[b],
            n / support[a],
            n * len(baskets) / support[a] / support[b],
        )
        for (a, b), n in count_itemset_support(baskets, 2).items()
        if n >= min_orders
    ]
    pairs_df = find_product_pairs(
        create_basket_items_df(shuffling, baskets), min_orders, ordinary_lines=6
    )
    assert_same_rows(pairs_df, expected)


def test_two_huge_orders_are_counted_without_enumerating_all_pairs(spark):
    bulk_items_df = spark.range(200_000).select(
        concat(lit("all"), col("id") % 2), floor(col("id") / 2).cast("string")
    )
    items_df = create_basket_items_df(spark, [["7", "8"], ["8", "elsewhere"]]).union(
        bulk_items_df
    )
    assert_same_rows(find_product_pairs(items_df), [("7", "8", 3, 3, 4, 1.0, 1.0)])


def test_finds_frequent_itemsets_of_every_size(shuffling):
    rng = random.Random(4)
    baskets = [rng.choices("ABCDEFGHIJKLÉ", k=rng.randrange(1, 6)) for _ in range(80)]
    baskets += [list("ABCDEF")] * 4 + [list("ABCDEFGHIJKLÉXYZ")] + [["X"] * 9]
    expected = [
        (itemset, size, support)
        for size in range(2, 9)
        for itemset, support in count_itemset_support(baskets, size).items()
        if support >= 5
    ]
    assert (tuple("ABCDEF"), 6, 5) in expected
    assert_same_rows(
        find_frequent_itemsets(create_basket_items_df(shuffling, baskets)), expected
    )


def test_candidates_from_large_basket_are_spread_across_partitions(spark):
    columns = (
        "'W1' AS basket",
        "1 AS orders",
        "array(0) AS stem",
        "sequence(1, 1000) AS endings",
    )
    candidates_df = generate_candidate_itemsets(spark.range(1).selectExpr(*columns))
    assert candidates_df.columns == ["basket", "orders", "stem", "ending"]
    partition_sizes = [
        row["count"]
        for row in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 499_500 and max(partition_sizes) < 499_500 / 3
