"""Jobs that train and apply the models on a snapshot folder.

By default each job predicts a period that ends by `DEFAULT_LOAD_DATE`, so that its output can be
backtested against actuals. Pass a later date to predict future periods.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from smeltery.functions.keys import match_key
from smeltery.layers.gold import get_current_products
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.layers.star import build_star_from_snapshot
from smeltery.models.categories import suggest_categories
from smeltery.models.forecast import forecast_demand
from smeltery.models.recommendations import recommend
from smeltery.models.repeat_purchase import predict_repeat_probabilities
from smeltery.models.segments import assign_segments
from smeltery.reports.customers import purchases, compute_rfm_measures
from smeltery.sources.snapshot import DEFAULT_LOAD_DATE

DEFAULT_CUTOFF = date(2025, 6, 30)
DEFAULT_FIRST_WEEK = date(2025, 10, 6)


def customer_segments(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value."""
    return assign_segments(
        compute_rfm_measures(build_silver_from_snapshot(spark, folder).sales, load_date)
    )


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each buyer's probability of ordering again in the six months after the cutoff."""
    return predict_repeat_probabilities(
        build_silver_from_snapshot(spark, folder).sales, cutoff
    )


def category_demand_forecast(
    spark: SparkSession, folder: str, first_week: date = DEFAULT_FIRST_WEEK
) -> DataFrame:
    """Forecast weekly unit sales per category for twelve weeks."""
    return forecast_demand(build_star_from_snapshot(spark, folder), first_week)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend each buyer's top ten products, excluding those purchased by the cutoff."""
    history = purchases(build_silver_from_snapshot(spark, folder).sales).filter(
        isnotnull("sls_prd_key") & (col("order_date") <= cutoff)
    )
    return recommend(history.withColumn("product_number", match_key("sls_prd_key")))


def product_category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest each current product's category from its name, to fix missing or incorrect ones."""
    silver = build_silver_from_snapshot(spark, folder)
    return suggest_categories(get_current_products(silver.products), silver.categories)
