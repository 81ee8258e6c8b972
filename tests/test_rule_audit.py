"""Tests for the parsing and cleaning rule audits, using small synthetic datasets."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from smeltery.quality.jobs import (
    dq_code_translations,
    dq_dimension_fanout,
    dq_join_coverage,
    dq_rejected_fields,
    dq_rule_effects,
)
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, PRODUCTS
from smeltery.sources.snapshot import EXTRACT_LINES
from tests.support import assert_same_rows, write_snapshot


@pytest.fixture
def snapshot(tmp_path):
    demographic_rows = [
        ("NASKV1", date(1990, 1, 1), "F\r"),
        ("NASKV1", date(2090, 1, 1), "F\r"),
        ("KV2", None, "Male"),
        (None, date(1890, 1, 1), None),
    ]
    return write_snapshot(tmp_path, {DEMOGRAPHICS: demographic_rows})


def test_code_translations_list_each_raw_value_with_its_label(spark, snapshot):
    assert_same_rows(
        dq_code_translations(spark, snapshot),
        [
            ("gen", "F\r", "Female", 2),
            ("gen", "Male", "Male", 1),
            ("gen", None, "Unknown", 1),
        ],
    )


def test_rule_effects_distinguish_changed_filled_and_nulled_values(spark, snapshot):
    effects = dq_rule_effects(spark, snapshot).collect()
    assert_same_rows(
        [row[1:] for row in effects if row.table_name == DEMOGRAPHICS],
        [("cid", 4, 2, 0, 0, 0), ("bdate", 4, 0, 0, 1, 0), ("gen", 4, 2, 1, 0, 0)],
    )
    assert {row[2:] for row in effects if row.table_name != DEMOGRAPHICS} == {
        (0, 0, 0, 0, 0)
    }


def test_each_invalid_field_of_a_rejected_line_is_counted(spark, tmp_path):
    too_long = "x" * 51
    csv_lines = [
        "CID,BDATE,GEN",
        f"KV1,5/5/1990,{too_long}\r",
        "KV2,1990-02-30,",
        "KV3;?",
        "KV4,,F",
    ]
    extract_rows = [
        ("people.csv", "cust_az12", *line) for line in enumerate(csv_lines, start=1)
    ]
    assert_same_rows(
        dq_rejected_fields(
            spark, write_snapshot(tmp_path, {EXTRACT_LINES: extract_rows})
        ),
        [("cust_az12", "bdate", 2, "1990-02-30"), ("cust_az12", "gen", 1, too_long)],
    )


def test_rule_effects_count_end_dated_versions_and_dropped_records(spark, tmp_path):
    validity_periods = [
        (2020, datetime(2020, 12, 31)),
        (2021, datetime(2000, 1, 1)),
        (2022, None),
    ]
    validity_periods += [(2023, datetime(2000, 1, 1))]
    tables = {
        PRODUCTS: [
            (year, "AA-BB-P1", "", 1, "M", datetime(year, 1, 1), end)
            for year, end in validity_periods
        ],
        CUSTOMERS: [
            (cst_id, "KV", "", "", "S", "F", None) for cst_id in (1, 1, 1, 2, None)
        ],
    }
    effects_df = dq_rule_effects(spark, write_snapshot(tmp_path, tables)).drop(
        "table_name"
    )
    assert_same_rows(
        effects_df.filter(col("column_name").isin("prd_end_dt", "cst_id")),
        [("prd_end_dt", 4, 1, 1, 1, 0), ("cst_id", 5, 0, 0, 0, 3)],
    )


def test_ambiguous_sales_counts_match_dimension_fanout(spark, sample):
    ambiguous_df = dq_join_coverage(spark, sample).filter(
        "outcome = 'ambiguous' AND link LIKE 'sales%'"
    )
    fanout_counts = (
        dq_dimension_fanout(spark, sample)
        .groupBy("dimension")
        .sum("line_count")
        .collect()
    )
    assert len(fanout_counts) == 2
    assert_same_rows(
        ambiguous_df.drop("outcome"),
        [(f"sales_{name}", n) for name, n in fanout_counts],
    )
