"""Tests for publishing, rewriting and looking up warehouse tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import SparkSession

from smeltery.operators.rows import create_small_df
from smeltery.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    short_lived_tables,
)
from smeltery.session import clone_session
from smeltery.warehouse import store
from smeltery.warehouse.inventory import count_table_rows
from smeltery.warehouse.store import ConcurrentModificationError, Warehouse
from smeltery.warehouse.table import BIGINT, TEXT, SchemaMismatchError, Table
from tests.support import assert_same_rows, get_executed_plan, count_shuffled_rows

NOTES = Table(
    "desk", "notes", {"id": BIGINT, "note": TEXT}, folders={"tens": "id DIV 10"}
)
DRAFTS = Table("desk", "drafts", NOTES.columns)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_small_df(spark, NOTES.columns, rows).coalesce(1)


def test_draft_is_invisible_until_published_and_readers_keep_their_snapshot(
    warehouse, notes
):
    original_df = warehouse.replace(NOTES, notes((1, "old")))
    draft = warehouse.write(NOTES, notes((2, "new")))
    assert_same_rows(warehouse.read(NOTES), [(1, "old")])

    warehouse.publish(draft, marks={"step": 2})
    reopened = Warehouse(warehouse.spark, warehouse.root.path)
    assert_same_rows(reopened.read(NOTES), [(2, "new")])
    assert reopened.mark("step") == 2
    assert_same_rows(original_df, [(1, "old")])


def test_create_adds_missing_tables_only(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "kept")))
    warehouse.create([NOTES, DRAFTS])
    assert warehouse.read(DRAFTS).dtypes == [("id", "bigint"), ("note", "string")]
    assert_same_rows(
        count_table_rows(warehouse, warehouse.tables()),
        [("desk", "notes", 1), ("desk", "drafts", 0)],
    )


@pytest.mark.parametrize("columns", [["id"], ["int(id) AS id", "note"]])
def test_write_rejects_schema_mismatch(warehouse, notes, columns):
    with pytest.raises(SchemaMismatchError):
        warehouse.write(NOTES, notes((1, "a")).selectExpr(*columns))


def test_rewrite_preserves_existing_files_and_compaction_preserves_rows(
    warehouse, notes
):
    before_df = warehouse.replace(
        NOTES, notes((1, "a"), (2, "b"), (11, "c"), (None, "d"))
    )
    changes_df = notes((2, "B"), (31, "e"))
    warehouse.publish(warehouse.rewrite(NOTES, changes_df.select("id"), changes_df))

    after_df = warehouse.read(NOTES)
    assert_same_rows(after_df, [(1, "a"), (2, "B"), (11, "c"), (None, "d"), (31, "e")])
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    partition_df = warehouse.read(NOTES, tens=[0, 7])
    assert_same_rows(partition_df, [(1, "a"), (2, "B")])
    assert all(
        "tens=0" in path for path in partition_df.inputFiles() if "tens=" in path
    )
    assert warehouse.read(NOTES, tens=[]).isEmpty()

    warehouse.compact(NOTES)
    assert len(warehouse.paths_of(NOTES)) == 1
    assert_same_rows(warehouse.read(NOTES), after_df)


def test_rewrite_replaces_rows_with_null_keys(warehouse, notes):
    warehouse.replace(DRAFTS, notes((1, "a"), (None, "b"), (None, "c")))
    changes_df = notes((None, "d"))
    warehouse.publish(warehouse.rewrite(DRAFTS, changes_df.select("id"), changes_df))
    assert_same_rows(warehouse.read(DRAFTS), [(1, "a"), (None, "d")])


def test_publish_fails_on_concurrent_modification(warehouse, notes):
    first, second = (
        warehouse.appended(warehouse.write(NOTES, notes((n, "a")))) for n in (1, 2)
    )
    warehouse.publish(first)
    with pytest.raises(ConcurrentModificationError):
        Warehouse(warehouse.spark, warehouse.root.path).publish(second)
    assert_same_rows(warehouse.read(NOTES), [(1, "a")])


def test_compaction_fails_on_concurrent_append(warehouse, notes, monkeypatch):
    warehouse.replace(NOTES, notes((1, "a")))
    other_writer = Warehouse(warehouse.spark, warehouse.root.path)
    original_publish = warehouse.publish

    def publish_after_concurrent_append(*drafts):
        other_writer.publish(
            other_writer.appended(other_writer.write(NOTES, notes((2, "b"))))
        )
        original_publish(*drafts)

    monkeypatch.setattr(warehouse, "publish", publish_after_concurrent_append)
    with pytest.raises(ConcurrentModificationError):
        warehouse.compact(NOTES)
    assert_same_rows(warehouse.read(NOTES), [(1, "a"), (2, "b")])


def test_pending_merges_are_compacted_when_limit_is_exceeded(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_MERGES", 2)
    warehouse.replace(DRAFTS, notes((1, "a"), (2, "b")))
    for note, expected_path_count in zip("cde", (3, 5, 1)):
        warehouse.publish(
            warehouse.rewrite(DRAFTS, notes((2, "")).select("id"), notes((2, note)))
        )
        assert_same_rows(warehouse.read(DRAFTS), [(1, "a"), (2, note)])
        assert len(warehouse.paths_of(DRAFTS)) == expected_path_count


def test_catalog_reflects_changes_published_by_any_writer(spark, warehouse, notes):
    warehouse.create([NOTES])
    assert warehouse.follow_in_catalog(prefix="test_") == ["test_desk.notes"]
    reader = spark.newSession()
    writer = Warehouse(spark, warehouse.root.path)
    assert reader.table("test_desk.notes").isEmpty()

    writer.replace(NOTES, notes((1, "a"), (11, "b")))
    writer.publish(writer.rewrite(NOTES, notes((1, "")).select("id"), notes((21, "c"))))
    assert_same_rows(reader.sql("SELECT note FROM test_desk.notes"), [("b",), ("c",)])
    partition_df = reader.sql("SELECT note FROM test_desk.notes WHERE tens = '1'")
    assert_same_rows(partition_df, [("b",)])
    assert "PartitionFilters: [isnotnull(tens" in get_executed_plan(partition_df)


def test_create_text_does_not_overwrite_existing_file(warehouse):
    warehouse.root.create_text("once.json", "1")
    with pytest.raises(FileExistsError):
        warehouse.root.create_text("once.json", "2")
    assert warehouse.root.read_text("once.json") == "1"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_clone_session_preserves_configs_not_settable_at_runtime(spark):
    base_session = clone_session(spark, {})
    SparkSession(
        spark.sparkContext,
        base_session._jsparkSession,
        {CHECKPOINT_SETTING: "/elsewhere"},
    )
    cloned_session = clone_session(base_session, {"spark.sql.shuffle.partitions": "77"})
    assert cloned_session.conf.get(CHECKPOINT_SETTING) == "/elsewhere"
    assert base_session.conf.get("spark.sql.shuffle.partitions") != "77"


def test_scratch_path_falls_back_to_sql_warehouse_dir_without_checkpoint_dir(
    spark, tmp_path
):
    stub_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": str(tmp_path)},
        sparkContext=SimpleNamespace(
            applicationId="app", getCheckpointDir=lambda: None
        ),
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert scratch_path(stub_session, "rows").startswith(
        f"file:{tmp_path}/smeltery-app/rows-"
    )


def test_temporary_tables_are_deleted_unless_retained(spark):
    with short_lived_tables() as retain:
        temp_df = materialize(spark.range(3))
        retained_df = retain(temp_df)
    assert not any(Path(urlsplit(path).path).exists() for path in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_read_after_large_merge_avoids_full_table_shuffle(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    warehouse = Warehouse(session, str(tmp_path))
    note_expr = "md5(string(nullif(id, 0))) AS note"
    warehouse.replace(DRAFTS, session.range(20_000).selectExpr("id", note_expr))
    changes_df = session.range(500).selectExpr("-id - 1 AS id", note_expr)
    warehouse.publish(warehouse.rewrite(DRAFTS, changes_df.select("note"), changes_df))
    ids_df = warehouse.read(DRAFTS).select("id")
    assert count_shuffled_rows(ids_df) < 20_000 / 5
    assert sorted(row.id for row in ids_df.collect()) == [
        *range(-500, 0),
        *range(500, 20_000),
    ]
