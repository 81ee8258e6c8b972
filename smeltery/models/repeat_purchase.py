"""Predict repeat purchases with a logistic regression on each customer's order cadence."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    datediff,
    isnotnull,
    lit,
    log,
    log1p,
    median,
    when,
)

from smeltery.models.training import repartition_deterministically
from smeltery.operators.rows import union_by_name
from smeltery.reports.customers import purchases
from smeltery.scratch import materialize, materialize_with_metrics

QUARTER, YEAR = 91, 364
NUM_CADENCE_FEATURES = 6
# Customers churn, so the odds of another order grow sublinearly with the horizon.
HORIZON_POWER = 0.75


def predict_repeat_probabilities(
    sales: DataFrame, cutoff: date, horizon_days: int = 184
) -> DataFrame:
    """Predict each buyer's probability of another order within `horizon_days` after `cutoff`.

    Uses all orders up to `cutoff` and none after it. A buyer's prior odds come from their order
    rate and recency. The regression adjusts that prior by training on two earlier as-of dates: the
    latest one with a known outcome, and one a year back, in the same season. A short history is
    trained on a shorter horizon, and fewer training examples lead to stronger regularisation
    toward the prior.
    """
    history = purchases(sales).filter(col("order_date") <= cutoff)
    order_dates, metrics = materialize_with_metrics(
        history.select("customer_id", "order_date").distinct(),
        median_age=median(datediff(lit(cutoff), "order_date")),
    )
    # Cap the lookback so that at least half of the history precedes each training as-of date.
    max_lookback = max(1, int(metrics["median_age"] or 0))
    past_examples = union_by_name(
        _build_cadence_features(
            order_dates, cutoff - timedelta(days_back), min(days_back, horizon_days)
        )
        for days_back in sorted(
            {
                min(max_lookback, horizon_days),
                min(max_lookback, max(YEAR, horizon_days)),
            }
        )
    )
    examples, metrics = materialize_with_metrics(
        union_by_name([past_examples, _build_prior_examples(order_dates)])
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="prior_log_odds",
        regParam=2 / metrics["rows"],
        tol=1e-3,
    )
    train_df = repartition_deterministically(
        examples, metrics["rows"], "customer_id", "as_of"
    )
    model = estimator.fit(_with_features(train_df))
    scored = model.transform(
        _with_features(
            materialize(_build_cadence_features(order_dates, cutoff, horizon_days))
        )
    )
    return scored.select(
        "customer_id", "last_order", F.round("prediction", 8).alias("probability")
    )


def _with_features(cadence_df: DataFrame) -> DataFrame:
    return cadence_df.withColumn("features", array_to_vector(col("rhythm")))


def _build_prior_examples(order_dates: DataFrame) -> DataFrame:
    """Build even-odds examples of both labels for two feature vectors, so any fit is well defined."""
    return order_dates.sparkSession.range(4, numPartitions=1).select(
        col("id").alias("customer_id"),
        array_repeat((col("id") < 2).cast("double"), NUM_CADENCE_FEATURES).alias(
            "rhythm"
        ),
        lit(0.0).alias("prior_log_odds"),
        (col("id") % 2).cast("double").alias("label"),
    )


def _build_cadence_features(
    order_dates: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build each buyer's features (`rhythm`) at `as_of`, with a `label` for whether they reordered."""
    days_ago = datediff(lit(as_of), "order_date")
    is_past = days_ago >= 0
    recency = F.min(when(is_past, days_ago))
    tenure = F.max(when(is_past, days_ago))
    order_count = count_if(is_past)
    # Orders expected since the last one, had the customer kept their historical order rate.
    missed_orders = recency * order_count / (tenure - recency + QUARTER)
    recent_counts = [
        count_if(days_ago.between(0, period - 1)) for period in (QUARTER, YEAR)
    ]
    quarterly_rate = QUARTER * order_count / (tenure + recency + QUARTER)
    prior_odds = quarterly_rate * (horizon_days / QUARTER) ** HORIZON_POWER
    cadence_df = order_dates.groupBy("customer_id").agg(
        lit(as_of).alias("as_of"),
        F.max("order_date").alias("last_order"),
        array(
            *map(log1p, [recency, tenure, order_count, missed_orders, *recent_counts])
        ).alias("rhythm"),
        log(prior_odds).alias("prior_log_odds"),
        (count_if(days_ago.between(-horizon_days, -1)) > 0)
        .cast("double")
        .alias("label"),
    )
    return cadence_df.filter(isnotnull("prior_log_odds"))
