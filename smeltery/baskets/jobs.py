"""Market basket analysis jobs that run on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.baskets.itemsets import find_frequent_itemsets
from smeltery.baskets.pairs import find_product_pairs
from smeltery.functions.keys import match_key
from smeltery.operators.rows import filter_not_null
from smeltery.sources.snapshot import read_sources


def _read_basket_items(spark: SparkSession, folder: str) -> DataFrame:
    return filter_not_null(
        read_sources(spark, folder).sales, "sls_ord_num", "sls_prd_key"
    ).select(
        col("sls_ord_num").alias("basket"), match_key("sls_prd_key").alias("product")
    )


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return find_product_pairs(_read_basket_items(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find itemsets that occur in at least five orders and at least 0.1% of all orders."""
    return find_frequent_itemsets(_read_basket_items(spark, folder))
