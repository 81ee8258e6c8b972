"""Clustering of customer ids that are linked by shared business keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from smeltery.functions.keys import match_key
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup
from smeltery.operators.rows import filter_not_null


def get_customer_key_pairs(records: DataFrame) -> DataFrame:
    """Return `customer_id` and `customer_number` for each current or past CRM record with both."""
    return (
        filter_not_null(records, "cst_id")
        .select(
            col("cst_id").alias("customer_id"),
            match_key("cst_key").alias("customer_number"),
        )
        .filter(col("customer_number") != "")
    )


def link_by_attributes(attributes: DataFrame) -> DataFrame:
    """Build edges between `customer_id`s that match on all other columns of `attributes`.

    Each id is linked to the smallest id in its group, which yields the same connected components as
    linking every pair.
    """
    match_cols = attributes.drop("customer_id").columns
    duplicate_groups = (
        attributes.groupBy(*match_cols)
        .agg(
            F.min("customer_id").alias("smallest"),
            F.max("customer_id").alias("greatest"),
        )
        .filter(col("smallest") < col("greatest"))
    )
    return lookup(attributes, duplicate_groups, match_cols, "inner").select(
        "customer_id", "smallest"
    )


def assign_master_ids(records: DataFrame, components: DataFrame) -> DataFrame:
    """Map each customer id in `records` to its `master_id`, the smallest id in its component."""
    ids = (
        filter_not_null(records, "cst_id")
        .select(col("cst_id").alias("node"))
        .distinct()
    )
    return ids.join(components, "node", "left").select(
        col("node").alias("customer_id"), coalesce("root", "node").alias("master_id")
    )


def cluster_by_shared_keys(records: DataFrame) -> DataFrame:
    """Return each customer id with its master id and cluster size, following links transitively."""
    components = connected_components(
        link_by_attributes(get_customer_key_pairs(records))
    )
    cluster_sizes = components.groupBy(col("root").alias("master_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    return lookup(
        assign_master_ids(records, components), cluster_sizes, "master_id"
    ).fillna({"cluster_size": 1})
