"""Test how many times the loads and quality checks scan their largest inputs."""

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from smeltery.layers.bronze import find_line_table_rejects
from smeltery.layers.gold import build_sales_fact
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.plans.bronze_load import load_bronze
from smeltery.plans.silver_load import IMPOSSIBLE_DATES, load_silver
from smeltery.quality import jobs as quality
from smeltery.schemas import CUSTOMERS, LOCATIONS, SALES, SILVER
from smeltery.sources.extracts import read_csv_extracts
from smeltery.sources.snapshot import (
    DEFAULT_LOAD_DATE,
    EXTRACT_LINES,
    read_sources,
    read_table,
)
from smeltery.warehouse.journal import Load
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    get_executed_plan,
    create_table_df,
    write_csv_files,
)


@pytest.fixture
def load(warehouse):
    return Load.begin(warehouse, DEFAULT_LOAD_DATE)


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented `df` and an accumulator counting the rows read from it by all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    return df.filter(udf(count_row, "boolean").asNondeterministic()()), rows_read


def test_silver_load_records_invalid_dates_in_single_pass(spark, load, empty):
    valid_row = ("WO1", "P1", 1, 20240101, 0, 20240103, 10, 1, 10)
    invalid_leap_day_row = ("WO2", "P1", 1, 20230229, 20230301, 20230302, -5, 2, None)
    negative_date_row = (None, None, None, None, None, -2023010, None, None, None)
    sales_df, rows_read = track_rows_read(
        create_table_df(
            spark,
            SALES,
            [valid_row, invalid_leap_day_row, invalid_leap_day_row, negative_date_row],
        )
    )
    load_silver(load, read_sources(spark, empty).with_table(SALES, sales_df), [SALES])
    assert rows_read.value == 4
    assert_same_rows(
        load.warehouse.read(IMPOSSIBLE_DATES),
        [invalid_leap_day_row, invalid_leap_day_row, negative_date_row],
    )
    published_schemas = {
        table.full_name: table.schema for table in load.warehouse.tables()
    }
    assert published_schemas[SILVER[SALES].full_name] == SILVER[SALES].schema


def test_silver_checks_scan_sales_and_customers_once(spark, awkward, monkeypatch):
    bronze = read_sources(spark, awkward)
    sales_df, sales_rows_read = track_rows_read(bronze.sales)
    customers_df, customer_rows_read = track_rows_read(bronze.customers)
    tracked_sources = bronze.with_table(SALES, sales_df).with_table(
        CUSTOMERS, customers_df
    )
    monkeypatch.setattr(quality, "read_sources", lambda *_: tracked_sources)
    results_df = quality.dq_silver_suite(spark, awkward)
    assert_same_rows(results_df, get_expected_rows("dq_silver_suite", awkward))
    assert sales_rows_read.value == bronze.sales.count()
    assert customer_rows_read.value == bronze.customers.count()


def test_fact_build_samples_sales_once_for_both_large_dimensions(shuffling, awkward):
    sales_df = build_silver_from_snapshot(shuffling, awkward).sales
    tracked_sales_df, rows_read = track_rows_read(sales_df)
    customers_df = shuffling.range(3).selectExpr(
        "id AS customer_key", "id AS customer_id"
    )
    products_df = shuffling.range(3).selectExpr(
        "id AS product_key", "'P' || id AS product_number"
    )
    build_sales_fact(tracked_sales_df, customers_df, products_df)
    assert rows_read.value == sales_df.count()


def test_rejects_for_all_sources_use_single_scan(spark, awkward):
    plan = get_executed_plan(
        find_line_table_rejects(read_table(spark, awkward, EXTRACT_LINES))
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_bronze_report_counts_files_without_scanning_lines(spark, load, tmp_path):
    csv_lines = ["CID,CNTRY", "KV-1,DE"]
    extract_lines = [
        (f"loc_a101_{n}.csv", "", *line)
        for n in range(3)
        for line in enumerate(csv_lines)
    ]
    extracts = read_csv_extracts(
        spark, write_csv_files(tmp_path / "delivery", extract_lines)
    )
    report_df = load_bronze(load, {LOCATIONS: extracts[LOCATIONS]}).report()
    assert_same_rows(report_df.drop("seconds"), [(LOCATIONS, 3, 3, 0)])
    assert not [path for path in report_df.inputFiles() if "verdict=" in path]
