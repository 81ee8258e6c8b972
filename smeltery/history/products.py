"""Point-in-time product costs and diffs between builds of the product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from smeltery.functions.amounts import margin
from smeltery.functions.keys import match_key
from smeltery.operators.asof import join_as_of
from smeltery.operators.rows import filter_not_null


def join_product_cost_asof(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each silver order line to the product version valid on its order date, and add margin.

    Silver validity intervals are contiguous and the last is open-ended, so the valid version is the
    most recently started one, excluding versions that were superseded on their start date.
    """
    has_valid_interval = isnull("prd_end_dt") | (
        col("prd_end_dt") >= col("prd_start_dt")
    )
    versions = products.filter(has_valid_interval).select(
        match_key("prd_key").alias("_product"),
        "prd_start_dt",
        col("prd_id").alias("product_id"),
        col("prd_cost").alias("unit_cost"),
    )
    order_lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    lines_with_cost = join_as_of(
        order_lines.withColumn("_product", match_key("sls_prd_key")),
        versions,
        on="_product",
        day="sls_order_dt",
        start="prd_start_dt",
    )
    return lines_with_cost.drop("_product").withColumn(
        "margin", margin(col("sls_sales"), col("sls_quantity"), col("unit_cost"))
    )


def diff_product_dimensions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the product numbers that differ between two builds of the product dimension.

    `change_type` is added, removed, changed or rekeyed (only the surrogate key changed). Rows that
    share a product number are deduplicated to the one with the lowest key.
    """
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.attributes != new.attributes, "changed")
        .when(old.product_key != new.product_key, "rekeyed")
    )
    return (
        _group_by_product_number(before, "old")
        .join(_group_by_product_number(after, "new"), "product_number", "full")
        .select(
            "product_number",
            change_type.alias("change_type"),
            old.product_key.alias("old_key"),
            new.product_key.alias("new_key"),
            old.attributes.product_cost.alias("old_cost"),
            new.attributes.product_cost.alias("new_cost"),
        )
        .filter(isnotnull("change_type"))
    )


def _group_by_product_number(dimension: DataFrame, output_col: str) -> DataFrame:
    attributes = struct(*dimension.drop("product_key", "product_number").columns)
    return (
        filter_not_null(dimension, "product_number")
        .groupBy(match_key("product_number").alias("product_number"))
        .agg(
            F.min(struct("product_key", attributes.alias("attributes"))).alias(
                output_col
            )
        )
    )
