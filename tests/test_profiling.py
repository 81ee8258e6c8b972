"""Tests that profiling estimates stay within their error bounds and row counts are exact."""

from collections import Counter

import pytest

from smeltery.profiling import jobs
from smeltery.schemas import SOURCE_COLUMNS
from smeltery.specs import render_spec_sql
from smeltery.warehouse.table import TEXT
from tests.support import run_sql

SILVER_SALES = f"({render_spec_sql('silver_sales')})"


@pytest.fixture(params=["sample", "awkward", "empty"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_column_profile(spark, snapshot):
    profile = {
        row[:2]: row[2:]
        for row in jobs.source_column_profile(spark, snapshot).collect()
    }
    expected = {}
    for table, columns in SOURCE_COLUMNS.items():
        _, rows = run_sql(f"FROM {table}", snapshot)
        for index, (column, data_type) in enumerate(columns.items()):
            values = [row[index] for row in rows if row[index] is not None]
            text_stats = [None, None]
            if data_type == TEXT:
                padded_count = sum(value != value.strip(" ") for value in values)
                text_stats = [padded_count, max(map(len, values), default=0)]
            null_count = len(rows) - len(values)
            expected[table, column] = (
                len(rows),
                null_count,
                *text_stats,
                approx_count(len(set(values))),
            )
    assert profile == expected


def test_distinct_buyers(spark, snapshot):
    _, exact_rows = run_sql(
        f"""SELECT upper(rtrim(sls_prd_key, ' ')) AS product, year(sls_order_dt) AS order_year,
                   count(*) AS lines, count(DISTINCT sls_cust_id)
            FROM {SILVER_SALES}
            WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
            GROUP BY CUBE (product, order_year) HAVING lines > 0""",
        snapshot,
    )
    actual = {
        row[:2]: row[2:]
        for row in jobs.approx_distinct_buyers(spark, snapshot).collect()
    }
    assert actual == {row[:2]: (row[2], approx_count(row[3])) for row in exact_rows}


def test_heavy_hitter_keys(spark, snapshot):
    key_exprs = "sls_cust_id::VARCHAR, upper(rtrim(sls_prd_key, ' '))"
    _, rows = run_sql(f"SELECT {key_exprs} FROM crm_sales_details", snapshot)
    exact_counts = Counter(
        pair for row in rows for pair in zip(["sls_cust_id", "sls_prd_key"], row)
    )
    estimates = {
        row[:2]: row[2] for row in jobs.approx_heavy_keys(spark, snapshot).collect()
    }
    heavy_hitters = {
        key
        for key in exact_counts
        if key[1] is not None and exact_counts[key] >= len(rows) / 100
    }
    assert heavy_hitters <= estimates.keys()
    for key, estimate in estimates.items():
        assert key[1] is not None and exact_counts[key] >= len(rows) / 200
        assert abs(estimate - exact_counts[key]) <= len(rows) / 1000


def test_order_value_quantiles(spark, snapshot):
    _, monthly_values = run_sql(
        f"""SELECT month, list(value ORDER BY value)
            FROM (SELECT date_trunc('month', min(sls_order_dt))::DATE AS month,
                         sum(sls_sales) AS value
                  FROM {SILVER_SALES} WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
            WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY month""",
        snapshot,
    )
    rows = jobs.approx_order_value_quantiles(spark, snapshot).collect()
    actual = {row[0]: row[1:] for row in rows}
    assert actual.keys() == dict(monthly_values).keys()
    for month, values in monthly_values:
        count, *estimates = actual[month]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 1000 + 1
            )
