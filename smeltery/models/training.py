"""Helpers for reproducible MLlib training."""

from math import ceil

from numpy import ndarray
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from smeltery.operators.sizing import get_shuffle_partitions
from smeltery.scratch import materialize_with_metrics

SEED = 7
ROWS_PER_TASK = 50_000


def estimate_num_partitions(rows: DataFrame, row_count: int) -> int:
    return min(get_shuffle_partitions(rows), 1 + ceil(row_count / ROWS_PER_TASK))


def repartition_deterministically(
    rows: DataFrame, row_count: int, *key: str
) -> DataFrame:
    """Repartition `rows` evenly, in an order that depends only on their unique `key`.

    MLlib samples initial points by position, so a seed is only reproducible with a fixed row order.
    """
    return rows.repartition(
        estimate_num_partitions(rows, row_count), *key
    ).sortWithinPartitions(*key)


def fit_k_means(
    points: DataFrame, key: str, **kmeans_params
) -> tuple[DataFrame, list[ndarray]]:
    """Cluster `points` by `features`; return them with a `prediction` column, and the centroids.

    MLlib fails with fewer than two distinct points, so in that case all rows go to cluster 0.
    """
    features_hash = F.hash("features")
    points, metrics = materialize_with_metrics(
        points, varied=F.min(features_hash) < F.max(features_hash)
    )
    if not metrics["varied"]:
        return points.withColumn("prediction", lit(0)), []
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(seed=SEED, solver="row", **kmeans_params)
    model = kmeans.fit(repartition_deterministically(points, metrics["rows"], key))
    return model.transform(points), model.clusterCenters()
