"""Evaluate the models on a holdout period and test them on degenerate training data."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from smeltery.concurrency import run_concurrently
from smeltery.jobs import get_module_jobs
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.models import jobs, recommendations, training
from smeltery.models.repeat_purchase import predict_repeat_probabilities
from smeltery.operators.rows import create_small_df
from smeltery.schemas import CATEGORIES, PRODUCTS, SALES
from smeltery.session import clone_session
from smeltery.warehouse.table import BIGINT, TEXT
from tests import scoring
from tests.support import assert_same_rows, count_shuffled_rows, write_snapshot


@pytest.fixture(scope="module")
def periods(sample):
    return scoring.split_train_holdout(
        scoring.load_dated_purchases(sample), jobs.DEFAULT_CUTOFF
    )


def test_segments_are_compact_and_ordered_by_value(spark, sample):
    segments = jobs.customer_segments(spark, sample).toPandas()
    stable_fraction, unexplained_variance = scoring.compute_segment_quality(segments)
    assert stable_fraction >= 0.98 and unexplained_variance <= 0.4
    median_spend = segments.groupby("segment").monetary.median()
    assert list(median_spend.index) == [0, 1, 2, 3, 4]
    assert median_spend.idxmin() == 0 and median_spend.idxmax() == 4


def test_repeat_scores_beat_recency_baseline_and_are_calibrated(spark, sample, periods):
    train, holdout = periods
    scores = (
        jobs.repeat_purchase_scores(spark, sample).toPandas().set_index("customer_id")
    )
    assert (
        scores.last_order.to_dict() == train.groupby("customer_id").day.max().to_dict()
    )
    repurchased = scores.index.to_series().isin(holdout.customer_id)
    recency_auc = scoring.compute_roc_auc(scores.last_order, repurchased)
    assert scoring.compute_roc_auc(scores.probability, repurchased) > recency_auc
    assert scores.probability.mean() == pytest.approx(repurchased.mean(), abs=0.04)


def test_repeat_scores_stay_accurate_with_six_months_of_history(spark, sample, periods):
    sales_df = build_silver_from_snapshot(spark, sample).sales.filter(
        col("sls_order_dt") >= date(2025, 1, 1)
    )
    scores = predict_repeat_probabilities(sales_df, jobs.DEFAULT_CUTOFF).toPandas()
    repurchased = scores.customer_id.isin(periods[1].customer_id)
    recency_auc = scoring.compute_roc_auc(scores.last_order, repurchased)
    assert scoring.compute_roc_auc(scores.probability, repurchased) > recency_auc
    assert scores.probability.mean() == pytest.approx(repurchased.mean(), abs=0.08)


def test_forecast_captures_annual_spike_and_baseline_is_recent_mean(spark, tmp_path):
    def make_sales_rows(weeks_ago: int, count: int) -> list[tuple]:
        date_code = int(
            f"{jobs.DEFAULT_FIRST_WEEK - timedelta(weeks=weeks_ago):%Y%m%d}"
        )
        return [("WO1", "P1", 1, date_code, 0, 0, 15, 3, 5)] * count

    tables = {
        SALES: [
            row
            for lag in range(1, 70)
            for row in make_sales_rows(lag, 20 if lag == 50 else 2)
        ],
        PRODUCTS: [(1, "AA-BB-P1", "Tent", 1, "M", None, None)],
        CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
    }
    forecast = sorted(
        jobs.category_demand_forecast(spark, write_snapshot(tmp_path, tables)).collect()
    )
    assert [row.baseline_units for row in forecast] == [6] * 12
    assert [row.forecast_units for row in forecast] == pytest.approx(
        [6, 6, 60] + [6] * 9
    )


def test_forecast_beats_recent_mean_baseline(spark, sample):
    forecast = jobs.category_demand_forecast(spark, sample).toPandas()
    expected_weeks = [
        jobs.DEFAULT_FIRST_WEEK + timedelta(weeks=offset) for offset in range(12)
    ]
    assert all(
        sorted(weeks) == expected_weeks
        for _, weeks in forecast.groupby("category").week_start
    )
    error, baseline_error = scoring.compute_forecast_errors(forecast, sample)
    assert error <= 0.7 * baseline_error


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(
    spark, sample, periods
):
    train, holdout = (period.dropna() for period in periods)
    recs = jobs.product_recommendations(spark, sample).toPandas()
    ranks = recs.groupby("customer_id").list_rank.agg(sorted).to_dict()
    assert ranks == dict.fromkeys(train.customer_id, list(range(1, 11)))
    assert not recs.duplicated(["customer_id", "product_number"]).any()
    assert scoring.count_hits(recs, train) == 0
    best_sellers = scoring.recommend_best_sellers(train)
    assert scoring.count_hits(recs, holdout) > 1.1 * scoring.count_hits(
        best_sellers, holdout
    )


def test_recommends_remaining_products_when_most_are_already_purchased(
    shuffling, monkeypatch
):
    monkeypatch.setattr(recommendations, "PLACES_PER_ROW", 7)
    products = [f"P{i:02}" for i in range(40)]
    purchases = {1: products, 2: products[:-2], 3: products[:25] * 2}
    orders_df = create_small_df(
        shuffling,
        {"customer_id": BIGINT, "product_number": TEXT},
        [
            (customer, product)
            for customer, purchased in purchases.items()
            for product in purchased
        ],
    )
    expected = {2: products[-2:], 3: products[25:35]}
    assert_same_rows(
        recommendations.recommend(orders_df),
        [
            (customer, *entry)
            for customer, recs in expected.items()
            for entry in enumerate(recs, 1)
        ],
    )


def test_recommend_limits_als_item_blocks_and_shuffled_rows(spark, monkeypatch):
    block_counts = []
    original_fit = recommendations.ALS.fit

    def spy_fit(estimator, ratings_df):
        block_counts.append(
            (estimator.getNumUserBlocks(), estimator.getNumItemBlocks())
        )
        return original_fit(estimator, ratings_df)

    monkeypatch.setattr(recommendations.ALS, "fit", spy_fit)
    monkeypatch.setattr(training, "ROWS_PER_TASK", 100)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders_df = session.range(4000).selectExpr(
        "id % 40 AS customer_id", "'P' || id AS product_number"
    )
    recs_df = recommendations.recommend(orders_df)
    assert count_shuffled_rows(recs_df) < 4000 and block_counts == [(8, 4)]
    unpurchased_recs = [
        row[:2] for row in recs_df.collect() if int(row[2][1:]) % 40 != row.customer_id
    ]
    assert sorted(unpurchased_recs) == [
        (customer, rank) for customer in range(40) for rank in range(1, 11)
    ]


def test_most_listed_categories_are_predicted_from_product_name(spark, sample):
    suggestions = jobs.product_category_suggestions(spark, sample).toPandas()
    labeled = suggestions.dropna(subset="listed_id")
    assert suggestions.suggested_id.isin(labeled.listed_id).all()
    assert (labeled.suggested_id == labeled.listed_id).mean() >= 0.75


def test_mislabeled_product_does_not_leak_its_label_into_its_suggestion(
    spark, tmp_path
):
    products = [("AA-TE", f"Tent {n}") for n in range(7)] + [
        ("BB-ST", "Small stove")
    ] * 4
    products += [
        ("BB-ST", "Unique tent"),
        ("CC-XX", "Only one"),
        ("ZZ-ZZ", "STOVE"),
        ("ZZ-ZZ", None),
    ]
    tables = {
        PRODUCTS: [
            (prd_id, f"{code}-P{prd_id}", name, 1, "M", datetime(2024, 1, 1), None)
            for prd_id, (code, name) in enumerate(products)
        ],
        CATEGORIES: [(code, "", "", "No") for code in ("AA_TE", "bb_st ", "CC_XX")],
    }
    suggestions_df = jobs.product_category_suggestions(
        spark, write_snapshot(tmp_path, tables)
    )
    assert_same_rows(
        suggestions_df.filter(col("prd_id") >= 10).select(
            "prd_nm", "listed_id", "suggested_id"
        ),
        [
            ("Small stove", "BB_ST", "BB_ST"),
            ("Unique tent", "BB_ST", "AA_TE"),
            ("Only one", "CC_XX", "AA_TE"),
            ("STOVE", None, "BB_ST"),
            (None, None, "AA_TE"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "last_code"),
    [
        (jobs.repeat_purchase_scores, 20250630),
        (jobs.product_recommendations, 20250630),
        (jobs.category_demand_forecast, 20251005),
    ],
)
def test_sales_after_cutoff_do_not_affect_predictions(
    spark, awkward, awkward_rows, tmp_path, job, last_code
):
    sales_to_cutoff = [
        row for row in awkward_rows[SALES] if row[3] and row[3] <= last_code
    ]
    truncated_snapshot = write_snapshot(
        tmp_path, {**awkward_rows, SALES: sales_to_cutoff[::-1]}
    )
    full_result, truncated_result = run_concurrently(
        spark,
        [
            lambda: job(spark, awkward).collect(),
            lambda: job(spark, truncated_snapshot).collect(),
        ],
    )
    assert full_result and not any(None in tuple(row) for row in full_result)
    assert_same_rows(full_result, truncated_result)


@pytest.mark.parametrize("lines", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, tmp_path, lines):
    tables = {
        SALES: [("WO1", "P1", 1, 20250101, 0, 0, 5, 1, 5)] * lines,
        PRODUCTS: [(1, "AA-BB-P1", "Tent", 1, "M", None, None)] * lines,
        CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
    }
    snapshot_dir = write_snapshot(tmp_path, tables)
    assert {
        name: len(job(spark, snapshot_dir).collect())
        for name, job in get_module_jobs(jobs).items()
    } == {
        "customer_segments": lines,
        "repeat_purchase_scores": lines,
        "category_demand_forecast": 12 * lines,
        "product_recommendations": 0,
        "product_category_suggestions": lines,
    }
