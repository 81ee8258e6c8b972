"""Approximate aggregations over order lines: distinct buyers and order value quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from smeltery.functions.dates import truncate_to_month
from smeltery.functions.keys import match_key
from smeltery.operators.rows import filter_not_null
from smeltery.profiling.sketches import HLL_BITS
from smeltery.warehouse.table import BIGINT, BINARY, INT, TEXT, Table

BUYER_SKETCHES = Table(
    "mart",
    "buyer_sketches",
    {"product_number": TEXT, "order_year": INT, "line_count": BIGINT, "buyers": BINARY},
)

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate silver sales to a line count and HyperLogLog buyer sketch per product and year."""
    return (
        filter_not_null(sales, "sls_cust_id", "sls_prd_key", "sls_order_dt")
        .groupBy(
            match_key("sls_prd_key").alias("product_number"),
            year("sls_order_dt").alias("order_year"),
        )
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("sls_cust_id", HLL_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct buyers, cubed by product and year.

    Only the sketches are required, so sketches of new sales can be appended incrementally.
    """
    return sketches_df.cube("product_number", "order_year").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )


def estimate_order_value_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return monthly order counts and value quantiles, with relative rank error 1 / `accuracy`."""
    orders_df = (
        filter_not_null(sales, "sls_ord_num")
        .groupBy("sls_ord_num")
        .agg(
            truncate_to_month(F.min("sls_order_dt")).alias("order_month"),
            F.sum("sls_sales").alias("value"),
        )
    )
    quantiles = percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), accuracy
    )
    return (
        filter_not_null(orders_df, "order_month", "value")
        .groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ),
        )
    )
