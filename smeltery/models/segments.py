"""Customer segmentation with k-means over recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from smeltery.models.training import fit_k_means
from smeltery.scratch import materialize_with_metrics

# The RFM measures, each signed so that a higher value means a more valuable customer.
MEASURE_SIGNS = {"recency_days": -1, "frequency": 1, "monetary": 1}


def assign_segments(measures: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` to each customer's measures, numbered from 0 (least valuable) upward.

    The measures are long-tailed, so they are log-transformed and standardised before clustering.
    """
    log_measures = {name: log1p(greatest(name, lit(0))) for name in MEASURE_SIGNS}
    measures, metrics = materialize_with_metrics(
        measures,
        **{f"mean_{name}": avg(value) for name, value in log_measures.items()},
        **{f"spread_{name}": stddev_pop(value) for name, value in log_measures.items()},
    )
    scaled = [
        (value - metrics[f"mean_{name}"]) / (metrics[f"spread_{name}"] or 1)
        for name, value in log_measures.items()
    ]
    features_df = measures.withColumn("features", array_to_vector(array(*scaled)))
    clustered, centroids = fit_k_means(
        features_df, "customer_id", k=num_segments, maxIter=100, tol=5e-3
    )

    cluster_scores = [
        centroid @ list(MEASURE_SIGNS.values()) for centroid in centroids
    ] or [0]
    clusters_by_score = sorted(
        range(len(cluster_scores)), key=cluster_scores.__getitem__
    )
    segment = array_position(lit(clusters_by_score), col("prediction")).cast("int") - 1
    return clustered.select(*measures.columns, segment.alias("segment"))
