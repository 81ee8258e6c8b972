"""Fuzzy-match customers: same birth date and first name, last names at most one edit apart.

Blocking avoids an all-pairs comparison. Exact matches form a group, and groups are compared only
if their last names share a wildcard pattern, so the cost scales with the number of true matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from smeltery.operators.joins import semi_join, lookup
from smeltery.operators.tiles import expand_member_pairs
from smeltery.scratch import materialize

BLOCKING_COLUMNS = ["birthdate", "first_name"]
FULL_MATCH_COLUMNS = [*BLOCKING_COLUMNS, "last_name"]


def group_by_blocking_key(profiles_df: DataFrame) -> DataFrame:
    """Return profiles that share a birth date and first name with another customer.

    Names are lowercased. Profiles that also share a last name get the same `group` struct, which
    contains their smallest customer id.
    """
    customers_df = profiles_df.select(
        "customer_id",
        "birthdate",
        lower("first_name").alias("first_name"),
        lower("last_name").alias("last_name"),
    ).filter(
        isnotnull("birthdate") & (col("first_name") != "") & (col("last_name") != "")
    )
    customers_df = materialize(customers_df)
    shared_blocks_df = (
        customers_df.groupBy(*BLOCKING_COLUMNS)
        .agg((F.min("customer_id") < F.max("customer_id")).alias("shared"))
        .filter("shared")
    )
    customers_df = semi_join(
        customers_df, shared_blocks_df.select(*BLOCKING_COLUMNS)
    ).distinct()
    groups_df = customers_df.groupBy(*FULL_MATCH_COLUMNS).agg(
        struct("birthdate", F.min("customer_id").alias("first_id")).alias("group")
    )
    return materialize(lookup(customers_df, groups_df, FULL_MATCH_COLUMNS, "inner"))


def find_pairs_one_edit_apart(grouped_df: DataFrame) -> DataFrame:
    """Return the (`group_a`, `group_b`) pairs within a block whose last names are one edit apart.

    `grouped_df` is the output of `group_by_blocking_key`. Each name expands to about 20 patterns,
    but Spark estimates the patterns to be smaller than the materialized names and would broadcast
    them. The join hints force a sort-merge join instead.
    """
    names_df = _get_group_representatives(grouped_df).select(
        "group", *FULL_MATCH_COLUMNS
    )
    patterns_df = names_df.withColumn(
        "place", explode(sequence(lit(0), 2 * length("last_name")))
    ).select("group", _hash_wildcard_pattern(col("place")).alias("pattern"))
    right_patterns_df = patterns_df.toDF("group_b", "pattern").hint("merge")
    pairs_df = (
        lookup(
            patterns_df.toDF("group_a", "pattern"),
            right_patterns_df,
            "pattern",
            "inner",
        )
        .filter(col("group_a") < col("group_b"))
        .select("group_a", "group_b")
        .distinct()
    )
    # Pattern hashes can collide, so verify each pair against the original values.
    for side in "ab":
        side_df = names_df.select("group", struct(*BLOCKING_COLUMNS), "last_name")
        side_df = side_df.toDF(f"group_{side}", f"agreeing_{side}", f"name_{side}")
        pairs_df = lookup(pairs_df, side_df.hint("merge"), f"group_{side}", "inner")
    is_same_block = col("agreeing_a") == col("agreeing_b")
    is_one_edit_apart = levenshtein("name_a", "name_b", threshold=1) == 1
    return pairs_df.filter(is_same_block & is_one_edit_apart).select(
        "group_a", "group_b"
    )


def find_duplicate_candidates(profiles_df: DataFrame) -> DataFrame:
    """Return all matching customer id pairs with the edit distance between their last names."""
    grouped_df = group_by_blocking_key(profiles_df)
    self_pairs_df = _get_group_representatives(grouped_df).select(
        col("group").alias("group_a"), "group", lit(0)
    )
    group_pairs_df = (
        find_pairs_one_edit_apart(grouped_df)
        .withColumn("name_distance", lit(1))
        .union(self_pairs_df)
    )
    members_df = grouped_df.select("group", col("customer_id").alias("member"))
    # Deduplicate: customers with several birth dates can match each other more than once.
    return (
        expand_member_pairs(members_df, group_pairs_df)
        .distinct()
        .toDF("id_a", "id_b", "name_distance")
    )


def link_by_similar_name(profiles_df: DataFrame) -> DataFrame:
    """Return edges that connect the same ids as `find_duplicate_candidates`, without all pairs."""
    grouped_df = group_by_blocking_key(profiles_df)
    group_edges_df = find_pairs_one_edit_apart(grouped_df).select(
        "group_a.first_id", "group_b.first_id"
    )
    return grouped_df.select("customer_id", "group.first_id").union(group_edges_df)


def _get_group_representatives(grouped_df: DataFrame) -> DataFrame:
    return grouped_df.filter(col("customer_id") == col("group.first_id"))


def _hash_wildcard_pattern(position: Column) -> Column:
    """Hash the blocking key and the last name with a wildcard at `position`.

    An even position inserts the wildcard between characters; an odd one replaces a character.
    Two different names share a pattern if and only if they are one edit apart.
    """
    prefix = substr("last_name", lit(1), shiftright(position, 1))
    suffix = substr("last_name", shiftright(position + 1, 1) + 1)
    return xxhash64(*BLOCKING_COLUMNS, prefix, suffix)
