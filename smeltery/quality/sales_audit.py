"""Order line audits: changes made by cleaning, and anomalies that cleaning cannot detect."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    year,
    zeroifnull,
)

from smeltery.functions.keys import match_key
from smeltery.layers.silver import SALES_DATE_COLUMNS, get_sales_rules
from smeltery.operators.joins import salted_lookup
from smeltery.operators.quantiles import exact_quantiles
from smeltery.scratch import materialize


def audit_repairs(raw_sales: DataFrame) -> DataFrame:
    """Return the lines changed by cleaning and the net value change, per column and error type."""
    rules = get_sales_rules()
    comparison_df = raw_sales.withColumns(
        {f"new_{name}": value for name, value in rules.items()}
    )
    return (
        comparison_df.select(inline(array(*map(_change, rules))))
        .filter(isnotnull("column_name"))
        .groupBy("column_name", "fault")
        .agg(
            count("*").alias("changed_lines"),
            count_if("nulled").alias("nulled_lines"),
            F.sum("difference").alias("net_change"),
        )
    )


def _change(name: str) -> Column:
    """Return a struct describing how cleaning changed column `name`, or null if unchanged."""
    raw, cleaned = col(name), col(f"new_{name}")
    if name in SALES_DATE_COLUMNS:
        is_changed = raw.isNotNull() & cleaned.isNull()
        error_type = when(raw == 0, "zero").otherwise("invalid")
        difference = lit(None).cast("bigint")
    else:
        is_changed = ~raw.eqNullSafe(cleaned)
        error_type = (
            when(raw.isNull(), "missing")
            .when(raw <= 0, "not_positive")
            .otherwise("mismatch")
        )
        difference = zeroifnull(cleaned) - zeroifnull(raw)
    return when(
        is_changed,
        struct(
            lit(name).alias("column_name"),
            error_type.alias("fault"),
            cleaned.isNull().alias("nulled"),
            difference.alias("difference"),
        ),
    )


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Return orders with duplicate lines, or with more than one customer or order date.

    Distinct counts require several shuffles, so they are computed only for the few candidate
    orders flagged by a cheap pre-filter aggregation.
    """
    candidate_orders_df = materialize(_find_candidate_orders(sales))
    candidate_lines_df = salted_lookup(
        sales, candidate_orders_df, "sls_ord_num", "left_semi"
    )
    line_counts_df = candidate_lines_df.groupBy(*sales.columns).count()
    order_headers_df = line_counts_df.groupBy(
        "sls_ord_num", "sls_cust_id", "sls_order_dt"
    ).agg(F.sum("count").alias("lines"), F.sum(col("count") - 1).alias("repeats"))
    return (
        order_headers_df.groupBy("sls_ord_num")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("repeats").alias("repeated_lines"),
            count_distinct("sls_cust_id").alias("customer_count"),
            count_distinct("sls_order_dt").alias("date_count"),
        )
        .filter(
            (col("repeated_lines") > 0) | (greatest("customer_count", "date_count") > 1)
        )
    )


def _find_candidate_orders(sales: DataFrame) -> DataFrame:
    """Return the order numbers of all inconsistent orders, plus a few false positives.

    Each line sets one bit in a 64-bit mask based on its hash. An order with as many set bits as
    lines cannot contain duplicates. A second mask, built from different hash bits, eliminates most
    false positives caused by collisions.
    """
    bitmasks = [
        bit_or(
            call_function(
                "shiftleft", lit(1).cast("bigint"), shiftright("_hash", bit_offset)
            )
        )
        for bit_offset in (0, 6)
    ]
    may_have_duplicates = greatest(*map(bit_count, bitmasks)) < count("*")
    conflict_flags = [
        F.min(name) != F.max(name) for name in ("sls_cust_id", "sls_order_dt")
    ]
    return (
        sales.withColumn("_hash", F.hash(*sales.columns))
        .groupBy("sls_ord_num")
        .agg(greatest(may_have_duplicates, *conflict_flags).alias("doubtful"))
        .filter("doubtful")
        .select("sls_ord_num")
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than `factor` times above or below the product's yearly median.

    A price with a misplaced digit passes the amount check if the amount is consistent with it.
    Products with fewer than `min_lines` lines in a year have no reliable median and are skipped.
    """
    group_cols = ["product_number", "order_year"]
    price = col("sls_price")
    median = col("median_price")
    prices_df = sales.select(
        "sls_ord_num",
        match_key("sls_prd_key").alias("product_number"),
        year("sls_order_dt").alias("order_year"),
        "sls_order_dt",
        "sls_price",
    ).filter(price > 0)
    price_stats_df = exact_quantiles(
        prices_df, group_cols, "sls_price", {"median_price": Fraction(1, 2)}
    )

    def is_outlier(value: Column) -> Column:
        return (value > median * factor) | (value * factor < median)

    # Few groups have outliers. Materialize them so Spark can broadcast instead of shuffling sales.
    outlier_groups_df = price_stats_df.filter(
        (col("count") >= min_lines) & (is_outlier(col("min")) | is_outlier(col("max")))
    )
    return (
        salted_lookup(
            prices_df,
            materialize(outlier_groups_df.select(*group_cols, median)),
            group_cols,
            "inner",
        )
        .filter(is_outlier(price))
        .select("sls_ord_num", "product_number", "sls_order_dt", price, median)
    )
