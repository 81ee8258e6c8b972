"""Frequent itemset mining with the Apriori algorithm.

Each pass extends only the frequent itemsets, by one product (Agrawal and Srikant, 1994). MLlib's
FP-growth is not used because it fails on even one basket with a few hundred frequent products.
"""

from fractions import Fraction
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from smeltery.operators.joins import lookup
from smeltery.operators.rows import union_by_name
from smeltery.operators.sizing import get_shuffle_partitions
from smeltery.scratch import materialize, materialize_with_metrics

# Large baskets are expanded in tiles. Each tile pairs this many products with all subsequent ones.
PRODUCTS_PER_TILE = 16


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_orders` and `min_support`.

    `items` has one (`basket`, `product`) row per order line, and `min_support` is a fraction of all
    baskets. Infrequent products are pruned before baskets are collected into arrays. At most
    (lines per basket) / `min_support` products remain, which bounds basket size at any data volume.
    """
    min_count = max(
        min_orders, ceil(min_support * items.select("basket").distinct().count())
    )
    # A product's line count is an upper bound on its basket count and is cheaper to compute.
    frequent_products = (
        items.groupBy("product").count().filter(col("count") >= min_count)
    )
    prefix_groups = (
        lookup(items, materialize(frequent_products), "product", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_set("product")).alias("endings"))
        .filter(F.size("endings") > 1)
        .groupBy("endings")
        .agg(F.count("*").alias("orders"), F.min("basket").alias("basket"))
        .withColumn("stem", F.slice("endings", 1, 0))
    )
    results = []
    for size in count(2):
        candidates = materialize(generate_candidate_itemsets(prefix_groups))
        support = candidates.groupBy("stem", "ending").agg(
            F.sum("orders").alias("order_count")
        )
        frequent, metrics = materialize_with_metrics(
            support.filter(col("order_count") >= min_count)
        )
        products = array_append("stem", col("ending")).alias("products")
        results.append(
            frequent.select(products, lit(size).alias("set_size"), "order_count")
        )
        # A frequent itemset of the next size requires size + 1 frequent subsets of this size.
        if metrics["rows"] <= size:
            return union_by_name(results)
        prefix_groups = (
            lookup(candidates, frequent, ["stem", "ending"], "left_semi")
            .groupBy("basket", "orders", "stem")
            .agg(sort_array(collect_list("ending")).alias("endings"))
            .filter(F.size("endings") > 1)
        )


def generate_candidate_itemsets(prefix_groups: DataFrame) -> DataFrame:
    """Generate candidates by pairing a basket's frequent itemsets that share a prefix (`stem`).

    Each pair of `endings` yields one row with the extended `stem` and a single `ending`. Pruned
    products are not reconsidered, and the tiles of a large basket are spread across tasks.
    """
    size = F.size("endings")
    tile_starts = explode(sequence(lit(1), size - 1, lit(PRODUCTS_PER_TILE)))
    return (
        prefix_groups.withColumn("start", tile_starts)
        .withColumn("endings", F.slice("endings", col("start"), size))
        .repartition(get_shuffle_partitions(prefix_groups), "basket", "stem", "start")
        .select(
            "*",
            posexplode(F.slice("endings", 1, PRODUCTS_PER_TILE)).alias("place", "next"),
        )
        .select(
            "basket",
            "orders",
            array_append("stem", col("next")).alias("stem"),
            explode(F.slice("endings", col("place") + 2, size)).alias("ending"),
        )
    )
