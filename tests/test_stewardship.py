"""Tests for correction replay and customer erasure. All test data is synthetic."""

from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from smeltery.schemas import (
    BRONZE,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMER,
    LOCATIONS,
    REJECTED_LINES,
    SALES,
)
from smeltery.sources.snapshot import EXTRACT_CORRECTIONS, EXTRACT_LINES
from smeltery.stewardship.jobs import customer_data_erasure, quarantine_replay
from smeltery.stewardship.replay import get_quarantine_outcomes, replay_corrections
from smeltery.warehouse.store import Warehouse
from tests.support import assert_same_rows, create_table_df, write_snapshot


def get_published_paths(warehouse) -> dict[str, list[str]]:
    return {table.full_name: warehouse.paths_of(table) for table in warehouse.tables()}


def test_correction_replay_is_idempotent_across_batches(spark, warehouse, tmp_path):
    csv_lines = ["CID,CNTRY", "KV-1,DE", "KV-2;US", "junk", "KV-4", "KV-5"]
    extract_rows = [
        ("places.csv", "loc_a101", *line) for line in enumerate(csv_lines, start=1)
    ]
    corrections = [
        (3, "KV-2"),
        (5, "KV-4;UK"),
        (2, "KV-1,FR"),
        (3, "KV-2,US\r"),
        (3, "KV-2,CA"),
        (4, ""),
    ]
    corrections += [(5, f"KV-4,{'x' * 51}"), (6, None)]
    corrections = [
        (seq, "places.csv", *fields) for seq, fields in enumerate(corrections, start=1)
    ]
    snapshot_dir = write_snapshot(
        tmp_path / "in",
        {EXTRACT_LINES: extract_rows, EXTRACT_CORRECTIONS: corrections[:3]},
    )
    quarantine_replay(spark, snapshot_dir, warehouse.root.path)
    replay_corrections(
        warehouse, create_table_df(spark, EXTRACT_CORRECTIONS, corrections[3:])
    )

    paths_before = get_published_paths(warehouse)
    replay_corrections(
        warehouse, create_table_df(spark, EXTRACT_CORRECTIONS, corrections * 2)
    )
    assert get_published_paths(warehouse) == paths_before
    assert_same_rows(
        get_quarantine_outcomes(warehouse).drop("file_name", "source_name"),
        [
            (3, "loaded", 4, None, "KV-2,US", 2),
            (4, "discarded", 6, None, None, 2),
            (5, "quarantined", 7, "too_long", None, 2),
            (6, "quarantined", None, "field_count", None, 2),
        ],
    )
    assert_same_rows(
        warehouse.read(BRONZE[LOCATIONS]), [("KV-1", "DE"), ("KV-2", "US")]
    )
    assert_same_rows(warehouse.read(REJECTED_LINES).select("line_no"), [(5,), (6,)])


def test_erasure_purges_data_from_all_files_and_retains_shared_keys(
    spark, warehouse, tmp_path
):
    old_date = date(2022, 12, 31)
    records = [
        (1, "KV1", "Forgotten", old_date),
        (1, "KV2", "Forgotten", None),
        (2, "kv2 ", "Buyer", old_date),
    ]
    records += [
        (3, "KV3", "Recent", date(2023, 1, 1)),
        (None, "KV4", "Nameless", old_date),
    ]
    tables = {
        CUSTOMERS: [
            (cst_id, key, name, "", "S", "F", created)
            for cst_id, key, name, created in records
        ],
        DEMOGRAPHICS: [("NASKV1", None, "Forgotten"), ("NASKV2", None, "F")],
        LOCATIONS: [("KV-1", "Forgotten")] * 2,
        SALES: [
            ("W1", "P1", 1, 20221231, 0, 0, 5, 1, 5),
            ("W2", "P1", 2, 20230101, 0, 0, 5, 1, 5),
        ],
    }
    snapshot_dir = write_snapshot(tmp_path / "in", tables)
    warehouse_dir = warehouse.root.path
    assert_same_rows(
        customer_data_erasure(spark, snapshot_dir, warehouse_dir),
        [(1, 2, 1, 2, [1, 2], 2)],
    )

    def find_files_containing(text: str) -> list[Path]:
        files = Path(urlsplit(warehouse_dir).path).rglob("*.parquet")
        return [
            path
            for path in files
            if text in str(pq.read_table(path).to_pylist()).lower()
        ]

    assert find_files_containing("nameless") and not find_files_containing("forgotten")
    assert_same_rows(warehouse.read(BRONZE[DEMOGRAPHICS]), [("NASKV2", None, "F")])
    assert_same_rows(
        warehouse.read(DIM_CUSTOMER).select(
            "customer_key", "customer_id", "first_name"
        ),
        [(1, 1, None), (2, 1, None), (3, 2, "Buyer"), (4, 3, "Recent")],
    )

    paths_before = get_published_paths(warehouse)
    assert customer_data_erasure(spark, snapshot_dir, warehouse_dir).isEmpty()
    assert get_published_paths(warehouse) == paths_before


def test_directories_from_previous_run_are_reported_but_not_deleted(spark, warehouse):
    table = BRONZE[LOCATIONS]
    df = create_table_df(spark, LOCATIONS, [("KV-1", "DE")])
    previous_df = Warehouse(spark, warehouse.root.path).replace(table, df)
    (version,) = warehouse.paths_of(table)
    warehouse.replace(table, df)
    assert warehouse.discard_superseded(table) == [
        f"{warehouse.folder_of(table)}/{version}"
    ]
    assert previous_df.count() == 1
