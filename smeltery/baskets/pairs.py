"""Exact product pair co-occurrence counts, even when a basket contains every product.

Regular baskets are small, so their pairs are counted directly. Pairs in the largest baskets are
never enumerated. If a pair must share k baskets, the smallest of them is not among the k - 1
largest of either product, so candidate generation can skip those (prefix filtering; Chaudhuri,
Ganti and Kaushik, 2006). The skipped baskets are probed afterwards, for candidate pairs only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    posexplode,
    row_number,
    size,
    sort_array,
)

from smeltery.operators.joins import semi_join, anti_join, lookup
from smeltery.operators.rows import union_by_name
from smeltery.operators.tiles import expand_member_pairs
from smeltery.scratch import materialize, materialize_with_metrics

# Orders with more lines than this are bulk orders and are never collected into a single array.
BULK_BASKET_THRESHOLD = 500

PAIR_COLUMNS = ["product_a", "product_b"]


def find_product_pairs(
    items: DataFrame, min_orders: int = 3, ordinary_lines: int = BULK_BASKET_THRESHOLD
) -> DataFrame:
    """Return product pairs that occur in at least `min_orders` baskets, with confidence and lift.

    `items` has one (`basket`, `product`) row per order line.
    """
    large_orders = items.groupBy("basket").count().filter(col("count") > ordinary_lines)
    bulk_orders, bulk_metrics = materialize_with_metrics(large_orders)
    baskets, regular_metrics = materialize_with_metrics(
        lookup(items, bulk_orders, "basket", "left_anti")
        .groupBy("basket")
        .agg(sort_array(collect_set("product")).alias("products"))
        .select("products")
    )
    basket_products = baskets.select(explode("products").alias("product"))
    if bulk_metrics["rows"]:
        bulk_items = materialize(
            lookup(items, bulk_orders, "basket", "inner").distinct()
        )
        basket_products = basket_products.union(bulk_items.select("product"))
        pairs = _count_pairs_with_bulk_baskets(
            _explode_pairs(baskets), bulk_items, min_orders
        )
    else:
        pairs = _count_pairs(_explode_pairs(baskets))

    pairs = pairs.filter(col("pair_orders") >= min_orders)
    product_counts = basket_products.groupBy("product").count()
    for product_col, count_col in zip(PAIR_COLUMNS, ["orders_a", "orders_b"]):
        pairs = lookup(pairs, product_counts.toDF(product_col, count_col), product_col)
    confidence = col("pair_orders") / col("orders_a")
    lift = (
        confidence * (regular_metrics["rows"] + bulk_metrics["rows"]) / col("orders_b")
    )
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    later_products = F.slice("products", col("place") + 2, size("products"))
    return baskets.select(
        "products", posexplode("products").alias("place", "product_a")
    ).select("product_a", explode(later_products).alias("product_b"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(count("*").alias("pair_orders"))


def _count_pairs_with_bulk_baskets(
    regular_pairs: DataFrame, bulk_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return exact counts for a superset of the pairs that reach `min_orders`."""
    largest_first = Window.partitionBy("product").orderBy(desc("count"), "basket")
    deferred = materialize(
        bulk_items.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_orders)
        .select("basket", "product")
    )
    members = (
        anti_join(bulk_items, deferred)
        .select("basket", "product")
        .toDF("group", "member")
    )
    self_pairs = members.select("group").distinct().select("group", "group")
    bulk_pairs = expand_member_pairs(members, self_pairs.toDF("group_a", "group_b"))
    candidates = materialize(_count_pairs(regular_pairs.union(bulk_pairs)))

    basket_products = bulk_items.select("basket", "product")
    deferred_pairs = union_by_name(
        semi_join(
            lookup(
                candidates.select(*PAIR_COLUMNS),
                deferred.toDF("basket", key_col),
                key_col,
                "inner",
            ),
            basket_products.toDF("basket", other_col),
        )
        for key_col, other_col in (PAIR_COLUMNS, reversed(PAIR_COLUMNS))
    )
    return (
        union_by_name([candidates, _count_pairs(deferred_pairs.distinct())])
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("pair_orders").alias("pair_orders"))
    )
