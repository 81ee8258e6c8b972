"""Tests for full loads from CSV files to the star schema, including failure recovery."""

import gzip
from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from smeltery import schemas
from smeltery.concurrency import run_concurrently
from smeltery.layers.star import PublishedStar
from smeltery.plans import jobs
from smeltery.plans.bronze_load import TooManyRejects, load_bronze
from smeltery.plans.gold_load import export_sales
from smeltery.plans.refresh import refine, refresh
from smeltery.plans.silver_load import IMPOSSIBLE_DATES, ImpossibleDates
from smeltery.quality.suites import GOLD_RESULTS, SILVER_RESULTS, run_suite
from smeltery.reports.published import REPORT_NAMES, run_report
from smeltery.schemas import (
    BRONZE,
    FACT_SALES,
    LOCATIONS,
    REJECTED_LINES,
    SALES,
    SILVER,
)
from smeltery.session import clone_session
from smeltery.sources.extracts import read_csv_extracts, source_name
from smeltery.sources.snapshot import DEFAULT_LOAD_DATE, EXTRACT_LINES, read_sources
from smeltery.warehouse.journal import Load, read_journal
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.table import DATE, TIMESTAMP_NTZ, TEXT
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    write_csv_files,
    write_snapshot,
)

SILVER_SPECS = {
    schemas.CUSTOMERS: "silver_customers",
    schemas.PRODUCTS: "silver_products",
    schemas.SALES: "silver_sales",
    schemas.DEMOGRAPHICS: "silver_demographics",
    schemas.LOCATIONS: "silver_locations",
    schemas.CATEGORIES: "silver_categories",
}


def begin(warehouse: Warehouse) -> Load:
    return Load.begin(warehouse, DEFAULT_LOAD_DATE)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory, awkward_rows):
    return write_csv_files(
        tmp_path_factory.mktemp("csv files"), awkward_rows[EXTRACT_LINES]
    )


@pytest.fixture(scope="module")
def accepted(awkward):
    """Return the valid CSV lines of each source table as typed rows, parsed in Python."""

    def parse_field(value, data_type):
        if value is None or data_type == TEXT:
            return value
        parse = {DATE: date.fromisoformat, TIMESTAMP_NTZ: datetime.fromisoformat}.get(
            data_type, int
        )
        return parse(value)

    validated_lines = get_expected_rows("judged_lines", awkward)
    return {
        name: [
            tuple(map(parse_field, fields, columns.values()))
            for _, _, source, reject_reason, _, fields in validated_lines
            if source == source_name(name) and reject_reason is None
        ]
        for name, columns in schemas.SOURCE_COLUMNS.items()
    }


@pytest.fixture(scope="module")
def accepted_snapshot(tmp_path_factory, accepted):
    return write_snapshot(tmp_path_factory.mktemp("accepted"), accepted)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory, delivery):
    """Return a warehouse loaded twice, the second time reading each file in many splits."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    for session in (
        spark,
        clone_session(spark, {"spark.sql.files.maxPartitionBytes": "1500"}),
    ):
        refresh(begin(warehouse), read_csv_extracts(session, delivery))
    return warehouse


def test_bronze_contains_each_valid_line_once(refreshed, accepted):
    for name, table in BRONZE.items():
        assert_same_rows(refreshed.read(table), accepted[name])


def test_quarantine_records_file_and_line_number_of_each_reject(refreshed, awkward):
    assert_same_rows(
        refreshed.read(REJECTED_LINES), get_expected_rows("bronze_rejects", awkward)
    )


def test_silver_gold_and_quality_tables_match_specs(refreshed, accepted_snapshot):
    tables_by_spec = {
        **{spec: SILVER[name] for name, spec in SILVER_SPECS.items()},
        **{f"gold_{table.name}": table for table in (*schemas.STAR, schemas.DIM_DATE)},
        "dq_impossible_dates": IMPOSSIBLE_DATES,
        "dq_silver_suite": SILVER_RESULTS,
    }
    for spec, table in tables_by_spec.items():
        assert_same_rows(
            refreshed.read(table), get_expected_rows(spec, accepted_snapshot)
        )


def test_violating_rows_are_stored_for_each_check(refreshed):
    quality_tables = {
        table.name: table for table in refreshed.tables() if table.layer == "quality"
    }
    for check_name, violation_count, _ in refreshed.read(SILVER_RESULTS).collect():
        assert refreshed.read(quality_tables[check_name]).count() == violation_count
    assert not refreshed.read(quality_tables["value_domains"]).isEmpty()


def test_silver_rows_have_load_timestamp(refreshed):
    for table in SILVER.values():
        timestamps_df = (
            refreshed.read(table, "dwh_create_date")
            .select("dwh_create_date")
            .distinct()
        )
        (row,) = timestamps_df.collect()
        assert row.dwh_create_date is not None


def test_journal_records_step_per_table_and_layer(refreshed, accepted):
    steps = read_journal(refreshed).collect()
    assert all(step.status == "succeeded" and step.seconds > 0 for step in steps)
    layers = {step.layer for step in steps if step.table_name is None}
    assert layers == {"bronze", "silver", "gold", "quality"}
    row_counts = {
        step.table_name: step.row_count for step in steps if step.layer == "bronze"
    }
    assert row_counts == {
        None: None,
        **{name: len(rows) for name, rows in accepted.items()},
    }


def test_reports_read_published_tables(spark, refreshed, accepted_snapshot):
    def compare(name: str) -> None:
        report_df = run_report(refreshed, name, DEFAULT_LOAD_DATE)
        assert_same_rows(report_df, get_expected_rows(name, accepted_snapshot))

    run_concurrently(spark, [partial(compare, name) for name in REPORT_NAMES])


def test_export_is_partitioned_by_year_with_undated_partition(
    refreshed, accepted_snapshot
):
    exported_df = export_sales(refreshed, PublishedStar(refreshed))
    expected = get_expected_rows("gold_sales_export", accepted_snapshot)
    assert_same_rows(exported_df, expected)
    partition_dirs = {
        Path(urlsplit(path).path).parent.name for path in exported_df.inputFiles()
    }
    assert partition_dirs == {f"year={row[0] or 'undated'}" for row in expected}


def test_failed_load_preserves_previous_tables_and_resumes(
    spark, warehouse, awkward, tmp_path
):
    sales_row = ("WO1", "P1", 1, 20240101, 20240102, 20240103, 10, 1, 10)
    refine(
        begin(warehouse),
        read_sources(spark, write_snapshot(tmp_path, {SALES: [sales_row]})),
    )

    with pytest.raises(ImpossibleDates):
        refine(begin(warehouse), read_sources(spark, awkward), strict_dates=True)
    assert (
        warehouse.read(SILVER[SALES]).count() == warehouse.read(FACT_SALES).count() == 1
    )
    (failure,) = (
        read_journal(warehouse)
        .filter("status = 'failed' AND table_name > ''")
        .collect()
    )
    assert failure.table_name == SALES and failure.error.startswith("ImpossibleDates")

    paths_before_resume = warehouse.paths_of(SILVER[LOCATIONS])
    reopened = Warehouse(spark, warehouse.root.path)
    refine(Load.resume(reopened), read_sources(spark, awkward))
    assert reopened.paths_of(SILVER[LOCATIONS]) == paths_before_resume
    assert_same_rows(
        reopened.read(FACT_SALES), get_expected_rows("gold_fact_sales", awkward)
    )


def test_error_in_one_check_does_not_stop_other_checks(spark, warehouse):
    assertions = {
        "broken": lambda: spark.range(1).filter(col("no_such_column") > 0),
        "failing": lambda: spark.range(2),
        "passing": lambda: spark.range(0),
    }
    with pytest.raises(Exception, match="no_such_column"):
        run_suite(begin(warehouse), GOLD_RESULTS, assertions, {})
    assert_same_rows(
        warehouse.read(GOLD_RESULTS),
        [("broken", None, False), ("failing", 2, False), ("passing", 0, True)],
    )


def test_compressed_files_load_unless_max_rejects_is_exceeded(
    spark, warehouse, tmp_path
):
    # Synthetic input with a byte order mark, one malformed line and no trailing newline.
    content = "\ufeffCID,CNTRY\r\nKV-1,DE\r\nKV-2;FR\r\nKV-3,"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "LOC_A101.csv.gz").write_bytes(gzip.compress(content.encode()))
    extracts = read_csv_extracts(spark, str(tmp_path / "in"))
    with pytest.raises(TooManyRejects):
        load_bronze(begin(warehouse), extracts, max_rejects=0)
    assert warehouse.read(BRONZE[LOCATIONS]).isEmpty()

    report_df = load_bronze(begin(warehouse), extracts, max_rejects=1).report()
    assert_same_rows(
        warehouse.read(BRONZE[LOCATIONS]), [("KV-1", "DE"), ("KV-3", None)]
    )
    assert_same_rows(
        report_df.drop("seconds"),
        [(name, *((1, 2, 1) if name == LOCATIONS else (0, 0, 0))) for name in BRONZE],
    )
    with pytest.raises(FileNotFoundError, match="sales_details"):
        read_csv_extracts(spark, str(tmp_path / "in"), complete=True)


@pytest.mark.parametrize("snapshot", ["awkward", "empty"])
def test_silver_report_counts_rows_and_nulls(request, spark, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    expected = []
    for name, spec in SILVER_SPECS.items():
        rows = get_expected_rows(spec, snapshot_dir)
        null_count = sum(row.count(None) for row in rows)
        expected.append(
            (
                name,
                read_sources(spark, snapshot_dir)[name].count(),
                len(rows),
                null_count,
            )
        )
    assert_same_rows(jobs.silver_load(spark, snapshot_dir).drop("seconds"), expected)


def test_load_audit_reports_all_layers_and_failed_steps(spark, tmp_path):
    csv_lines = ["CID,CNTRY", "KV-1,DE", "KV-2,US", "broken"]
    extract_lines = [
        ("places.csv", "loc_a101", *line) for line in enumerate(csv_lines, start=1)
    ]
    snapshot_dir = write_snapshot(tmp_path, {EXTRACT_LINES: extract_lines})
    audit_rows = jobs.load_audit(spark, snapshot_dir).collect()
    assert {(row.status, row.error) for row in audit_rows} == {("succeeded", None)}
    assert {row.layer for row in audit_rows} == {"bronze", "silver", "gold", "quality"}
    assert [row.row_count for row in audit_rows if row.table_name == LOCATIONS] == [
        2,
        2,
    ]

    failed_df = jobs.load_audit(spark, snapshot_dir, max_rejects=0).filter(
        col("status") == "failed"
    )
    error = f"TooManyRejects: {LOCATIONS} has 1 malformed lines"
    assert_same_rows(
        failed_df.select("layer", "table_name", "error"),
        [("bronze", LOCATIONS, error), ("bronze", None, error)],
    )


def test_files_sharing_a_task_fail_instead_of_loading_headers_as_data(
    spark, warehouse, tmp_path
):
    csv_lines = ["CID,CNTRY", "KV-1,DE"]
    extract_lines = [
        (f"loc_a101_{n}.csv", "", *line)
        for n in range(3)
        for line in enumerate(csv_lines)
    ]
    extract_df = read_csv_extracts(
        spark, write_csv_files(tmp_path / "delivery", extract_lines)
    )[LOCATIONS]
    extract_df.sparkSession.conf.set("spark.sql.files.maxPartitionNum", "1")
    with pytest.raises(Exception, match="not read in a task of its own"):
        load_bronze(Load.begin(warehouse, DEFAULT_LOAD_DATE), {LOCATIONS: extract_df})
    assert warehouse.read(schemas.BRONZE[LOCATIONS]).isEmpty()
