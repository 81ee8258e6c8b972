"""Tests each report on three synthetic order lines against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from smeltery.jobs import get_module_jobs
from smeltery.operators.distinct import deduplicate_rows
from smeltery.quality.jobs import dq_sales_amounts, dq_value_domains
from smeltery.reports import jobs, products
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    count_shuffled_rows,
    write_snapshot,
)

SHOP_TABLES = {
    CUSTOMERS: [
        (1, "KV1", "Ann", "Berg", "S", "F", None),
        (2, "KV2", "Bo", "Lind", "M", "M", None),
        (3, "KV3", "Cy", "Moss", "S", "M", None),
    ],
    DEMOGRAPHICS: [("KV1", date(1990, 5, 5), None), ("KV2", date(1960, 1, 1), None)],
    LOCATIONS: [("KV-1", "DE"), ("KV-2", "DE")],
    PRODUCTS: [
        (1, "AA-BB-P1", "Tent", 4, "M", datetime(2020, 1, 1), None),
        (2, "AA-BB-P2", "Tarp", 1, "R", datetime(2021, 1, 1), None),
    ],
    CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
    SALES: [
        ("W1", "P1", 1, 20231230, 20240102, 20231231, 30, 3, 10),
        ("W2", "P1", 1, 20240101, 20240102, 20240105, 60, 6, 10),
        ("W3", "P2", 2, 20240101, 20240101, 20240105, 10, 2, 5),
    ],
}
DEC_1, DEC_30, DEC_31 = (date(2023, 12, day) for day in (1, 30, 31))
JAN_1 = date(2024, 1, 1)

EXPECTED_REPORT_ROWS = {
    "sales_monthly_trend": [
        (DEC_1, 1, 1, 3, 30, 30, 30.0, None),
        (JAN_1, 2, 2, 8, 70, 70, 50.0, None),
    ],
    "sales_country_category_cube": [
        (
            4 * (not year) + 2 * (not country) + (not category),
            year,
            country,
            category,
            *totals,
        )
        for year, *totals in [
            (2023, 1, 30, 1, 1),
            (2024, 2, 70, 2, 2),
            (None, 3, 100, 3, 2),
        ]
        for country in ("Germany", None)
        for category in ("Shelter", None)
    ],
    "sales_by_demographics": [
        (30, "Female", "Single", 1, 90, 90, 0, 0, 0, 0),
        (60, "Male", "Married", 1, 10, 0, 10, 0, 0, 0),
    ],
    "top_products_by_country": [
        ("Germany", 2023, 1, 1, "P1", "Tent", 30, 3),
        ("Germany", 2024, 1, 1, "P1", "Tent", 60, 6),
        ("Germany", 2024, 2, 2, "P2", "Tarp", 10, 2),
    ],
    "product_yearly_performance": [
        (1, 2023, 30, 45.0, None, None),
        (1, 2024, 60, 45.0, 30, "Increase"),
        (2, 2024, 10, 10.0, None, None),
    ],
    "product_report": [
        (1, "P1", "Shelter", 2, 1, 9, 90, 54, DEC_30, JAN_1, 0.9),
        (2, "P2", "Shelter", 1, 1, 2, 10, 8, JAN_1, JAN_1, 0.1),
    ],
    "product_abc_classes": [(1, 90, 1, 0.9, "A"), (2, 10, 2, 1.0, "B")],
    "shipping_performance": [
        (DEC_1, "Germany", 1, 1, 3, 3, 1.0),
        (JAN_1, "Germany", 2, 2, 0, 1, 0.0),
    ],
    "open_order_backlog": [
        (DEC_30, 1, 30, 0),
        (DEC_31, 1, 30, 0),
        (JAN_1, 2, 90, 1),
        *((JAN_1 + timedelta(days), 0, 0, 0) for days in range(1, 731)),
    ],
    "customer_report": [
        (1, 1, 2, 1, 90, DEC_30, JAN_1, 2, "Shelter"),
        (2, 2, 1, 1, 10, JAN_1, JAN_1, None, "Shelter"),
        (3, 3, 0, 0, 0, None, None, None, None),
    ],
    "customer_rfm_scores": [(1, 730, 2, 90, 1, 3, 3), (2, 730, 1, 10, 1, 1, 1)],
    "customer_cohort_retention": [
        (DEC_1, 0, 1, 1, 1.0, 30),
        (DEC_1, 1, 1, 1, 1.0, 60),
        (JAN_1, 0, 1, 1, 1.0, 10),
    ],
    "rolling_active_customers": [
        (DEC_30, 1, 1, 1, 1, 1),
        (DEC_31, 0, 1, 1, 1, 0),
        (JAN_1, 2, 2, 2, 2, 1),
    ],
}


@pytest.mark.parametrize("name", get_module_jobs(jobs))
def test_report_matches_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        getattr(jobs, name)(spark, write_snapshot(tmp_path, SHOP_TABLES)),
        EXPECTED_REPORT_ROWS[name],
    )


@pytest.mark.parametrize("job", [dq_sales_amounts, dq_value_domains])
def test_dq_output_is_sorted_with_nulls_first(shuffling, awkward, job):
    rows = job(shuffling, awkward).collect()
    assert len(rows) > 10 and any(None in tuple(row) for row in rows)
    assert rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


def test_product_report_avoids_expand_for_distinct_counts(spark, tmp_path, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(products, "materialize", capture_plan_and_materialize)
    jobs.product_report(spark, write_snapshot(tmp_path, SHOP_TABLES))
    assert plans and not any("Expand" in plan for plan in plans)


def test_deduplicate_rows_keeps_partitions_small_under_skew(spark):
    value_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 6 END AS value"
    skewed_df = spark.range(30_000, numPartitions=2).selectExpr(value_expr)
    deduplicated_df = deduplicate_rows(skewed_df, 30_000, rows_per_task=3000)
    assert count_shuffled_rows(deduplicated_df) == 10_000
    assert_same_rows(deduplicated_df, [(value,) for value in (None, *range(-1, 5000))])
    partition_counts = deduplicated_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 600
