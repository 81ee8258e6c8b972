"""Tiled pair generation for jobs where a single group can produce a very large number of pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    pmod,
    xxhash64,
)

from smeltery.operators.joins import lookup
from smeltery.operators.sizing import get_shuffle_partitions

MEMBERS_PER_TILE = 256


def expand_member_pairs(
    members: DataFrame, group_pairs: DataFrame, members_per_tile: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Expand pairs of matching groups into pairs of their members.

    `members` has distinct (`group`, `member`) rows. Each row of `group_pairs` names `group_a` and
    `group_b`, which may be equal. It yields one row per member pair, with `member_a` < `member_b`,
    and keeps its other columns. Groups are split into tiles, and tile pairs are repartitioned
    across all tasks before they are exploded.

    There may be as many groups as members, and they use far more memory than Spark estimates from
    their file size, so they are never broadcast.
    """
    tile_counts = members.groupBy("group").agg(
        ceil(count("*") / members_per_tile).alias("tiles")
    )
    tiles = (
        lookup(members, tile_counts.hint("merge"), "group", "inner")
        .groupBy("group", pmod(xxhash64("member"), "tiles").alias("tile"))
        .agg(collect_list("member").alias("members"))
    )
    tile_pairs = group_pairs
    for side in "ab":
        side_tiles = tiles.toDF(*(f"{name}_{side}" for name in tiles.columns))
        tile_pairs = lookup(
            tile_pairs, side_tiles.hint("merge"), f"group_{side}", "inner"
        )

    is_same_group = col("group_a") == col("group_b")
    is_same_tile = is_same_group & (col("tile_a") == col("tile_b"))
    left, right = col("_one"), col("_other")
    return (
        tile_pairs.filter(~is_same_group | (col("tile_a") <= col("tile_b")))
        .repartition(
            get_shuffle_partitions(members), "group_a", "tile_a", "group_b", "tile_b"
        )
        .withColumn("_one", explode("members_a"))
        .withColumn("_other", explode("members_b"))
        .filter((left < right) | (~is_same_tile & (left != right)))
        .select(
            least(left, right).alias("member_a"),
            greatest(left, right).alias("member_b"),
            *group_pairs.drop("group_a", "group_b").columns,
        )
    )
