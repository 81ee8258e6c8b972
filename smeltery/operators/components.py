"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Every edge points from a `node` to a smaller `root`. Both steps rewire edges toward smaller roots,
preserving connectivity and adding no edges, until each component is a star. An iteration roughly
halves a chain's length. Each step is a grouped minimum and a lookup join, so the neighbours of a
high-degree node are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from smeltery.operators.joins import lookup
from smeltery.scratch import materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column integer edge list to its component's smallest node, `root`.

    The root itself has no row in the output.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    ).filter(col("node") != col("root"))
    # Rewiring only ever lowers edge endpoints, so an unchanged sum and count mean convergence.
    endpoint_sum = F.sum(col("node").cast("decimal(25, 0)") + col("root"))
    edges, metrics = materialize_with_metrics(edges.distinct(), ends=endpoint_sum)
    previous_metrics = None
    while metrics["rows"] and metrics != previous_metrics:
        previous_metrics = metrics
        # There are far fewer edges than source rows, so they need fewer partitions.
        num_partitions = 1 + metrics["rows"] // EDGES_PER_TASK
        rewired = _small_star(
            _large_star(edges.coalesce(num_partitions)).coalesce(num_partitions)
        )
        edges, metrics = materialize_with_metrics(
            rewired.coalesce(num_partitions), ends=endpoint_sum
        )
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at the smallest root of its current root."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    new_root = coalesce("lowest", "root").alias("root")
    return lookup(edges, min_roots, "root").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and attach its other roots to that one."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup(edges, _min_root_per_node(edges), "node", "inner")
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )
