"""Customer reports: summaries, RFM scores, cohort retention and rolling active counts.

A shared account can hold a large fraction of all order lines. To limit skew, lines are always
pre-aggregated by day, month or category before any window partitioned by customer.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    grouping,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    months_between,
    struct,
    trim,
    when,
)

from smeltery.functions.amounts import total
from smeltery.functions.dates import truncate_to_month
from smeltery.layers.star import Star
from smeltery.operators.quantiles import exact_quantiles
from smeltery.operators.rows import filter_not_null
from smeltery.operators.timeline import WeightedInterval, sum_intervals_by_day
from smeltery.scratch import materialize

TOP_SCORE = 5


def purchases(sales: DataFrame) -> DataFrame:
    """Return silver sales with a non-null customer and date, as `customer_id` and `order_date`."""
    return filter_not_null(sales, "sls_cust_id", "sls_order_dt").withColumnsRenamed(
        {"sls_cust_id": "customer_id", "sls_order_dt": "order_date"}
    )


def summaries(star: Star) -> DataFrame:
    """Summarize orders, revenue, longest order gap and top category per customer.

    Customers with no orders are included.
    """
    key = "customer_key"
    detail_cols = ["order_number", "order_date", "product_key", "category"]
    lines_df = filter_not_null(star.sales(key, *detail_cols, "sales_amount"), key)
    # Find each customer's distinct orders, dates and products in one pass. Only the product
    # grouping set carries revenue.
    grouping_sets = [
        [key, "order_number"],
        [key, "order_date"],
        [key, "product_key", "category"],
    ]
    preaggregated_df = (
        lines_df.groupingSets(grouping_sets, key, *detail_cols)
        .agg(when(grouping("product_key") == 0, F.sum("sales_amount")).alias("amount"))
        .groupBy(key, "order_date", trim("category").alias("category"))
        .agg(
            count("order_number").alias("orders"),
            count("product_key").alias("products"),
            total("amount").alias("amount"),
        )
    )
    previous_order_date = lag("order_date").over(
        Window.partitionBy(key).orderBy("order_date")
    )
    category_sort_key = when(isnotnull("category"), struct(-col("amount"), "category"))
    metrics_df = (
        preaggregated_df.withColumn("gap", datediff("order_date", previous_order_date))
        .groupBy(key)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("products").alias("product_count"),
            F.sum("amount").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.max("gap").alias("longest_gap_days"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    all_customers_df = star.customers.select(key, "customer_id").join(
        metrics_df, key, "left"
    )
    return all_customers_df.fillna({"order_count": 0, "product_count": 0, "revenue": 0})


def compute_rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute days since the last order, order count and total spend per customer up to `as_of`."""
    return (
        purchases(sales)
        .filter(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("frequency"),
            total("sls_sales").alias("monetary"),
        )
    )


def rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Return the RFM measures, each with a quintile score from 1 (worst) to 5 (best).

    A score is 1 plus the number of quintile thresholds strictly exceeded. Using four exact
    quantiles per measure avoids three global sorts of all customers and gives ties the same score.
    """
    measures_df = materialize(compute_rfm_measures(sales, as_of))
    score_inputs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted_df = measures_df.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    quintiles = {
        f"limit_{step}": Fraction(step, TOP_SCORE) for step in range(1, TOP_SCORE)
    }
    scores = dict.fromkeys(score_inputs, lit(1))
    for thresholds in exact_quantiles(
        unpivoted_df, ["score"], "merit", quintiles
    ).collect():
        exceeded = [
            (score_inputs[thresholds.score] > thresholds[name]).cast("int")
            for name in quintiles
        ]
        scores[thresholds.score] = 1 + sum(exceeded)
    return measures_df.withColumns(scores)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue by month of first purchase."""
    activity_df = (
        purchases(sales)
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("sls_sales").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
    )
    # The whole cohort is active in its first month, so the maximum active count is its size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity_df.groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"), total("amount").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def rolling_active(
    sales: DataFrame, periods: Sequence[int] = (1, 7, 28, 365)
) -> DataFrame:
    """Count distinct active customers per day for each trailing window of `periods` days.

    An order opens an activity interval that ends after the period or at the customer's next order,
    whichever is first. A customer's intervals never overlap, so counting them gives an exact
    distinct count.
    """
    max_period = max(periods)
    order_date = col("order_date")
    window = Window.partitionBy("customer_id").orderBy(order_date)
    days_to_next = least(
        datediff(lead(order_date).over(window), order_date), lit(max_period)
    )
    activity_df = (
        purchases(sales)
        .select("customer_id", order_date)
        .distinct()
        .select(
            order_date,
            days_to_next.alias("pause"),
            lag(order_date).over(window).isNull().alias("first"),
        )
        .groupBy(order_date, "pause")
        .agg(count("*").alias("buyers"), count_if("first").alias("newcomers"))
    )

    def build_interval(days: int, weight_col: str) -> WeightedInterval:
        return (
            order_date,
            date_add(order_date, least("pause", lit(days))),
            col(weight_col),
        )

    intervals = {f"active_{days}": build_interval(days, "buyers") for days in periods}
    intervals["new_customers"] = build_interval(1, "newcomers")
    # The last interval ends `max_period` days after the last order.
    last_order_date = date_sub(
        F.max("calendar_date").over(Window.partitionBy()), max_period
    )
    return sum_intervals_by_day(activity_df, intervals, last_order_date)
