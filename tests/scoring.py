"""Helpers for evaluating models and estimates against DuckDB results on the same snapshot."""

from datetime import date, timedelta

import numpy as np
import pandas as pd

from smeltery.specs import render_spec_sql
from tests.support import run_sql


def query_to_pandas(sql: str, snapshot_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, snapshot_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def load_dated_purchases(snapshot_dir: str) -> pd.DataFrame:
    return query_to_pandas(
        f"""SELECT sls_cust_id AS customer_id, upper(rtrim(sls_prd_key, ' ')) AS product_number,
                   sls_order_dt AS day
            FROM ({render_spec_sql("silver_sales")})
            WHERE customer_id IS NOT NULL AND day IS NOT NULL""",
        snapshot_dir,
    )


def split_train_holdout(
    purchases: pd.DataFrame, cutoff: date
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split purchases into a training set through `cutoff` and a six-month holdout after it."""
    after_cutoff = purchases[purchases.day > cutoff]
    return (
        purchases[purchases.day <= cutoff],
        after_cutoff[after_cutoff.day <= cutoff + timedelta(184)],
    )


def compute_roc_auc(scores: pd.Series, outcomes: pd.Series) -> float:
    num_positives = outcomes.sum()
    num_negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].mean() - (num_positives + 1) / 2) / num_negatives


def compute_segment_quality(segments: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of customers nearest their own centroid and of variance unexplained."""
    log_rfm = np.log1p(
        segments[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    points = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = points.groupby(segments.segment).mean()
    assigned_sq_dist = ((points - centroids.loc[segments.segment].values) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((points.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    return (
        assigned_sq_dist <= nearest_sq_dist + 1e-9
    ).mean(), assigned_sq_dist.sum() / (points**2).values.sum()


def recommend_best_sellers(history: pd.DataFrame) -> pd.DataFrame:
    """Recommend to each customer the top ten products by buyer count that they have not bought."""
    buyer_counts = history.groupby("product_number").customer_id.nunique()
    ranking = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    products_by_customer = history.groupby("customer_id").product_number.agg(set)
    recommendations = [
        (customer, product)
        for customer, purchased in products_by_customer.items()
        for product in [
            item for item in ranking[: len(purchased) + 10] if item not in purchased
        ][:10]
    ]
    return pd.DataFrame(recommendations, columns=["customer_id", "product_number"])


def count_hits(recommendations: pd.DataFrame, purchases: pd.DataFrame) -> int:
    return len(
        recommendations.merge(
            purchases[["customer_id", "product_number"]].drop_duplicates()
        )
    )


def compute_forecast_errors(
    forecast: pd.DataFrame, snapshot_dir: str
) -> tuple[float, float]:
    """Return the total absolute error of the forecast and of its baseline."""
    actual = query_to_pandas(
        f"""SELECT trim(category, ' ') AS category,
                   date_trunc('week', order_date)::DATE AS week_start, sum(quantity) AS units
            FROM ({render_spec_sql("star_sales")}) WHERE quantity > 0 GROUP BY ALL""",
        snapshot_dir,
    )
    joined = forecast.merge(actual, how="left").fillna({"units": 0})
    errors = (
        joined[["forecast_units", "baseline_units"]]
        .sub(joined.units, axis=0)
        .abs()
        .sum()
    )
    return errors.forecast_units, errors.baseline_units
