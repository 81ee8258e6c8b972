"""Product recommendations based on the purchases of similar customers.

Purchases are factorised by alternating least squares (ALS), and customers are grouped into a few
taste clusters by their latent factors. All products are ranked per cluster, and each customer gets
the top products they have not yet purchased. Unlike scoring every customer-product pair, the cost
grows only with the number of purchases.
"""

from math import ceil

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    zeroifnull,
)

from smeltery.models.training import SEED, fit_k_means, estimate_num_partitions
from smeltery.operators.joins import lookup
from smeltery.operators.ordering import number_rows
from smeltery.operators.rows import union_by_name
from smeltery.scratch import materialize, materialize_with_metrics

NUM_TASTE_CLUSTERS = 8
NUM_LATENT_FACTORS = 6
# Weight of a product's purchase share within the cluster; its overall share gets the remainder.
CLUSTER_WEIGHT = 0.6
# For customers with very many purchases, the ranking is searched in chunks of this size.
PLACES_PER_ROW = 10_000
# Each ALS iteration shuffles a customer's factors to every product block they purchased from, so
# use a few large blocks. The block count does not affect the fitted model.
PURCHASES_PER_PRODUCT_BLOCK = 12_000_000
MIN_PRODUCT_BLOCKS = 4


def recommend(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend unpurchased products per customer from `customer_id` and `product_number` rows."""
    interactions = materialize(
        orders.select("customer_id", "product_number").distinct()
    )
    products, metrics = materialize_with_metrics(
        interactions.groupBy("product_number").agg(count("*").alias("buyers")),
        purchases=F.sum("buyers"),
    )
    customers = _assign_taste_clusters(interactions, metrics["purchases"])
    clustered_purchases = materialize(
        lookup(interactions, customers, "customer_id", "inner")
    )
    rank, chunk_start = col("place"), col("start")
    ranking = _rank_products_by_cluster(
        clustered_purchases, products, metrics["purchases"]
    ).select(
        "taste", "product_number", ((rank - 1) % metrics["rows"] + 1).alias("place")
    )

    # Searching down to this rank fills the list even if all of a customer's purchases rank first.
    max_rank = least(col("owned") + top_n, lit(metrics["rows"]))
    chunks = customers.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(PLACES_PER_ROW)))
    )
    purchased_ranks = (
        _join_ranking(ranking, clustered_purchases, "product_number", max_rank)
        .filter(rank <= max_rank)
        .withColumn("start", rank - (rank - 1) % PLACES_PER_ROW)
    )
    chunk_ranks = sequence(
        chunk_start, least(chunk_start + PLACES_PER_ROW - 1, max_rank)
    )
    unpurchased_ranks = array_except(chunk_ranks, collect_list(rank))
    recommendations = (
        union_by_name([purchased_ranks, chunks])
        .groupBy(*chunks.columns)
        .agg(F.slice(unpurchased_ranks, 1, top_n).alias("free"))
        .groupBy("customer_id", "taste")
        .agg(sort_array(flatten(collect_list("free"))).alias("free"))
        .select("*", posexplode(F.slice("free", 1, top_n)).alias("index", "place"))
    )
    return _join_ranking(ranking, recommendations, "place", rank).select(
        "customer_id", (col("index") + 1).alias("list_rank"), "product_number"
    )


def _join_ranking(
    ranking: DataFrame, rows: DataFrame, join_col: str, max_rank: Column
) -> DataFrame:
    """Join `rows` to their cluster's ranking; matches beyond `max_rank` may be dropped.

    The first chunk of each ranking has a fixed size and is broadcast. Only rows whose `max_rank`
    exceeds that chunk are shuffled to join the remainder.
    """
    join_keys = ["taste", join_col]
    in_first_chunk = col("place") <= PLACES_PER_ROW
    head_matches = lookup(
        rows, broadcast(ranking.filter(in_first_chunk)), join_keys, "inner"
    )
    tail_matches = lookup(
        rows.filter(max_rank > PLACES_PER_ROW),
        ranking.filter(~in_first_chunk),
        join_keys,
        "inner",
    )
    return head_matches.union(tail_matches)


def _assign_taste_clusters(interactions: DataFrame, purchases: int | None) -> DataFrame:
    """Return each customer's cluster (`taste`) and number of purchased products (`owned`)."""
    customers = interactions.groupBy("customer_id").agg(count("*").alias("owned"))
    if not purchases:
        return customers.withColumn("taste", lit(0))
    # MLlib requires 32-bit ids. The few customers or products whose hashes collide share factors.
    user_id = F.hash("customer_id").alias("id")
    item_id = F.hash("product_number").alias("item")
    als = ALS(
        rank=NUM_LATENT_FACTORS,
        maxIter=8,
        implicitPrefs=True,
        alpha=10,
        userCol="id",
        seed=SEED,
    )
    num_partitions = estimate_num_partitions(interactions, purchases)
    num_product_blocks = max(
        MIN_PRODUCT_BLOCKS, ceil(purchases / PURCHASES_PER_PRODUCT_BLOCK)
    )
    als.setNumUserBlocks(num_partitions).setNumItemBlocks(
        min(num_partitions, num_product_blocks)
    )
    model = als.fit(interactions.select(user_id, item_id, lit(1).alias("rating")))
    # Normalise the factors, since their magnitude reflects purchase volume rather than preference.
    factors = model.userFactors.select(
        "id", array_to_vector(col("features")).alias("factors")
    )
    normalized = Normalizer(inputCol="factors", outputCol="features").transform(factors)
    clustered, _ = fit_k_means(normalized, "id", k=NUM_TASTE_CLUSTERS, tol=2e-2)
    assignments = clustered.select("id", col("prediction").alias("taste"))
    return materialize(
        customers.select("*", user_id).join(assignments, "id").drop("id")
    )


def _rank_products_by_cluster(
    clustered_purchases: DataFrame, products: DataFrame, purchases: int
) -> DataFrame:
    """Rank all products per cluster; `place` is a global row number by cluster, then best score."""
    cluster_counts = materialize(
        clustered_purchases.groupBy("taste", "product_number").count()
    )
    cluster_totals = dict(cluster_counts.groupBy("taste").agg(F.sum("count")).collect())
    weights = [
        CLUSTER_WEIGHT / cluster_totals.get(cluster_id, 1)
        for cluster_id in range(NUM_TASTE_CLUSTERS)
    ]
    global_score = (1 - CLUSTER_WEIGHT) * col("buyers") / lit(purchases)
    scored = (
        products.select("*", posexplode(lit(weights)).alias("taste", "weight"))
        .join(cluster_counts, ["taste", "product_number"], "left")
        .select(
            "taste",
            "product_number",
            (col("weight") * zeroifnull("count") + global_score).alias("score"),
        )
    )
    return number_rows(scored, "place", ["taste", desc("score"), "product_number"])
