"""Parquet tables under one root directory, with atomic multi-table commits.

A truncate-and-reload leaves a table empty if the load fails. Instead, a job writes new version
directories next to the existing ones and commits them with a small release manifest that lists the
paths of every table. Readers use the latest release, so they see the state either before or after
a commit, even if it spans several tables. Files are never overwritten.

Merges are merge-on-read: they write only the new rows and tombstones for the superseded keys,
which readers filter out.

A warehouse supports one writer process at a time and any number of concurrent readers.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from smeltery.files import Folder
from smeltery.operators.rows import create_small_df, union_by_name
from smeltery.operators.sieve import bloom_anti_join
from smeltery.schemas import SourceTables
from smeltery.scratch import observe, scratch_path
from smeltery.warehouse.catalog import register_view
from smeltery.warehouse.parts import (
    split_generations,
    tombstone_path,
    group_tombstones_by_key,
)
from smeltery.warehouse.table import Table, to_struct_type

# A merge that exceeds this many pending merges compacts the table, which keeps reads cheap.
MAX_PENDING_MERGES = 24

_CATALOG_PREFIX = "catalog_prefix"
_EMPTY_RELEASE = {"number": 0, "tables": {}, "marks": {}}


@dataclass(frozen=True)
class Draft:
    """A staged table version: written to storage, but not visible until it is published.

    `paths` are relative to the table directory. `metrics` describe the newly written rows. For an
    incremental change, as opposed to a full overwrite, `based_on` holds the published paths the
    draft was built from and is used to detect write conflicts.
    """

    table: Table
    paths: Sequence[str]
    metrics: Mapping[str, Any] = field(default_factory=dict)
    based_on: Sequence[str] | None = None


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table after a change to it was staged."""


class Warehouse:
    """Manages the tables under `root`, which may be on HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._releases = Folder(spark, f"{self.root.path}/releases")
        self._lock = threading.RLock()
        self._seen: dict | None = None
        self._own_versions: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at `root`, or a new one in shared scratch space if none is given."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def folder_of(self, table: Table) -> str:
        return f"{self.root.path}/{table.layer}/{table.name}"

    def new_version(self) -> str:
        """Generate a unique name for a version directory within a table directory."""
        version = f"v-{uuid.uuid4().hex}"
        self._own_versions.add(version)
        return version

    def tables(self) -> list[Table]:
        """Return all published tables, each with its published schema and partitioning."""
        published_tables = []
        for full_name, entry in sorted(self._release()["tables"].items()):
            columns = {
                col.name: col.dataType for col in StructType.fromJson(entry["schema"])
            }
            published_tables.append(
                Table(*full_name.split("."), columns, **entry["layout"])
            )
        return published_tables

    def has(self, table: Table) -> bool:
        """Return whether `table` has been published, even if it is empty."""
        return table.full_name in self._release()["tables"]

    def paths_of(self, table: Table) -> list[str]:
        """Return the published data and tombstone paths, relative to the table directory."""
        return _get_table_paths(self._release(), table)

    def mark(self, name: str) -> Any:
        """Return the latest value published under `name`, which jobs use as a checkpoint."""
        return self._release()["marks"].get(name)

    def read(self, table: Table, *tracking: str, **folders: Iterable) -> DataFrame:
        """Read the published rows with the data columns and the requested `tracking` columns.

        Pass partition values in `folders`, such as `month=["2024-01"]`, to prune partitions. An
        unpublished table reads as empty. The result is a snapshot and is not affected by later
        changes to the table.
        """
        return self.read_draft(Draft(table, self.paths_of(table)), *tracking, **folders)

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from the same release, even while a load publishes new ones."""
        release = self._release()
        return [
            self.read_draft(Draft(table, _get_table_paths(release, table)))
            for table in tables
        ]

    def read_draft(
        self, draft: Draft, *tracking: str, **folders: Iterable
    ) -> DataFrame:
        """Read a table version that may be unpublished. Takes the same options as `read`."""
        table = draft.table
        column_types = {**table.columns, **table.tracking}
        output_columns = [*table.columns, *tracking]
        tombstones = group_tombstones_by_key(draft.paths)

        def scan(paths: Sequence[str], column_names: Iterable[str]) -> DataFrame:
            columns = {name: column_types[name] for name in column_names}
            if not paths:
                return create_small_df(self.spark, columns, [])
            reader = self.spark.read.schema(to_struct_type(columns)).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(
                *(f"{self.folder_of(table)}/{path}" for path in paths)
            )

        if not tombstones:
            return scan(self._narrowed(table, draft.paths, folders), output_columns)
        df = union_by_name(
            scan(self._narrowed(table, paths, folders), column_types).withColumn(
                "_added", lit(generation)
            )
            for generation, paths in split_generations(draft.paths)
        )
        for key_columns, paths in tombstones.items():
            tombstones_df = union_by_name(
                scan([path], key_columns).withColumn("_removed", lit(generation))
                for generation, path in paths
            )
            predates_tombstone = F.col("_added") < F.col("_removed")
            df = bloom_anti_join(df, tombstones_df, key_columns, predates_tombstone)
        return df.select(*output_columns)

    def read_layer(self, tables: Mapping[str, Table]) -> SourceTables:
        return SourceTables(lambda name: self.read(tables[name]))

    def write(self, table: Table, rows: DataFrame, **metrics: Column) -> Draft:
        """Stage an overwrite of `table` with `rows`, collecting the row count and `metrics`."""
        version = self.new_version()
        rows = table.conform(rows)
        if table.clustered_by:
            rows = rows.hint("rebalance", *table.clustered_by)
        observed_df, observation = observe(rows, **metrics)
        (
            observed_df.withColumns(
                {name: expr(sql) for name, sql in table.folders.items()}
            )
            .write.partitionBy(*table.folders)
            .parquet(f"{self.folder_of(table)}/{version}")
        )
        write_metrics = observation.get
        return Draft(table, [version] if write_metrics["rows"] else [], write_metrics)

    def appended(self, draft: Draft) -> Draft:
        """Convert a staged overwrite into an append to the published rows."""
        published_paths = self.paths_of(draft.table)
        return replace(
            draft, paths=[*published_paths, *draft.paths], based_on=published_paths
        )

    def rewrite(self, table: Table, delete_keys: DataFrame, rows: DataFrame) -> Draft:
        """Stage a merge that deletes existing rows matching `delete_keys` and inserts `rows`.

        The columns of `delete_keys` form the merge key, and matching is null-safe. Existing rows
        are neither read nor rewritten unless `MAX_PENDING_MERGES` is exceeded.
        """
        published_paths = self.paths_of(table)
        paths = list(published_paths)
        if published_paths:
            tombstone_dir = tombstone_path(self.new_version(), delete_keys.columns)
            keys_df, observation = observe(delete_keys.distinct())
            keys_df.write.parquet(f"{self.folder_of(table)}/{tombstone_dir}")
            paths += [tombstone_dir] if observation.get["rows"] else []
        draft = self.write(table, rows)
        draft = replace(draft, paths=[*paths, *draft.paths], based_on=published_paths)
        pending_merges = sum(map(len, group_tombstones_by_key(draft.paths).values()))
        return self._compacted(draft) if pending_merges > MAX_PENDING_MERGES else draft

    def publish(self, *drafts: Draft, marks: Mapping[str, Any] | None = None) -> None:
        """Commit `drafts` and `marks` atomically as a new release."""
        entries = {
            draft.table.full_name: _build_manifest_entry(draft) for draft in drafts
        }
        with self._lock:
            current_release = self._release()
            for draft in drafts:
                if draft.based_on not in (
                    None,
                    _get_table_paths(current_release, draft.table),
                ):
                    raise ConcurrentModificationError(
                        f"{draft.table.full_name} changed; run the job again"
                    )
            release = {
                "number": current_release["number"] + 1,
                "tables": {**current_release["tables"], **entries},
                "marks": {**current_release["marks"], **(marks or {})},
            }
            self._releases.create_text(
                _release_file_name(release["number"]), json.dumps(release)
            )
            if (prefix := release["marks"].get(_CATALOG_PREFIX)) is not None:
                self.name_tables(prefix, [draft.table for draft in drafts])

    def name_tables(
        self, prefix: str = "", tables: Iterable[Table] | None = None
    ) -> list[str]:
        """Register the current state of `tables` (default: all) as SQL views.

        Views are named `<prefix><layer>.<name>`.
        """
        return [
            register_view(
                self.spark, prefix, table, self.folder_of(table), self.paths_of(table)
            )
            for table in (self.tables() if tables is None else tables)
        ]

    def follow_in_catalog(self, prefix: str = "") -> list[str]:
        """Register views for all tables and refresh them whenever any job publishes."""
        with self._lock:
            self.publish(marks={_CATALOG_PREFIX: prefix})
            return self.name_tables(prefix)

    def create(self, tables: Iterable[Table]) -> None:
        """Create any of `tables` that do not exist, as empty tables with their declared schema."""
        published_tables = self._release()["tables"]
        if missing := [
            Draft(table, [])
            for table in tables
            if table.full_name not in published_tables
        ]:
            self.publish(*missing)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite `table` with `rows`, commit, and return the published table."""
        self.publish(self.write(table, rows))
        return self.read(table)

    def compact(self, table: Table) -> None:
        """Compact the small files left by merges or streaming into one rebalanced version."""
        published_paths = self.paths_of(table)
        self.publish(
            self._compacted(Draft(table, published_paths, based_on=published_paths))
        )

    def discard_superseded(self, table: Table) -> list[str]:
        """Delete the unreferenced versions of `table` that this instance wrote.

        Returns the unreferenced directories from other writers, which are left in place. Readers
        of earlier releases lose the deleted rows, so use this only for data that must be purged.
        """
        active_versions = {path.partition("/")[0] for path in self.paths_of(table)}
        skipped_dirs = []
        for version_dir in Folder(self.spark, self.folder_of(table)).matches("v-*"):
            version = version_dir.rpartition("/")[2]
            if version in self._own_versions - active_versions:
                Folder(self.spark, version_dir).discard()
            elif version not in active_versions:
                skipped_dirs.append(version_dir)
        return skipped_dirs

    def _compacted(self, draft: Draft) -> Draft:
        df = self.read_draft(draft, *draft.table.tracking).hint("rebalance")
        return replace(self.write(draft.table, df), based_on=draft.based_on)

    def _narrowed(
        self, table: Table, paths: Sequence[str], folders: Mapping
    ) -> Sequence[str]:
        """Prune `paths` to the existing partition directories that match the given values."""
        if unknown_columns := folders.keys() - table.folders.keys():
            raise KeyError(
                f"{table.full_name} has no folders by {', '.join(unknown_columns)}"
            )
        if not folders:
            return paths
        partition_values = {
            name: ",".join(map(str, folders.get(name, ["*"]))) for name in table.folders
        }
        pattern = "/".join(
            f"{name}={{{values}}}" for name, values in partition_values.items()
        )
        table_dir = Folder(self.spark, self.folder_of(table))
        partition_dirs = (
            folder
            for path in paths
            for folder in table_dir.matches(f"{path}/{pattern}")
        )
        return [folder.removeprefix(f"{table_dir.path}/") for folder in partition_dirs]

    def _release(self) -> dict:
        """Return the latest release manifest.

        The directory is listed only once; later calls just check for the next release numbers.
        """
        with self._lock:
            if self._seen is None:
                latest_file = self._releases.last_match("*.json")
                self._seen = (
                    json.loads(self._releases.read_text(latest_file))
                    if latest_file
                    else _EMPTY_RELEASE
                )
            while self._releases.holds(
                next_file := _release_file_name(self._seen["number"] + 1)
            ):
                self._seen = json.loads(self._releases.read_text(next_file))
            return self._seen


def _build_manifest_entry(draft: Draft) -> dict:
    table = draft.table
    layout = {"folders": table.folders, "clustered_by": table.clustered_by}
    return {"schema": table.schema.jsonValue(), "layout": layout, "paths": draft.paths}


def _release_file_name(release_number: int) -> str:
    return f"{release_number:012d}.json"


def _get_table_paths(release: dict, table: Table) -> list[str]:
    return release["tables"].get(table.full_name, {}).get("paths", [])
