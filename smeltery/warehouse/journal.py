"""Load journal: an audit log of each load's steps, durations and errors."""

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from smeltery.files import Folder
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import Table

log = logging.getLogger(__name__)

JOURNAL_FOLDER = "journal"
JOURNAL_SCHEMA = (
    "load_id string, layer string, table_name string, started_at timestamp, "
    "status string, seconds double, row_count bigint, error string"
)
LAST_LOAD = "last_load"


@dataclass
class Step:
    """A journal entry. If `table_name` is None, it covers a whole layer."""

    load_id: str
    layer: str
    table_name: str | None
    started_at: str
    status: str = "failed"
    seconds: float = 0.0
    row_count: int | None = None
    error: str | None = None


class Run:
    """A warehouse operation whose steps are timed and journalled under one load ID."""

    def __init__(self, warehouse: Warehouse, load_id: str | None = None):
        self.warehouse = warehouse
        self.load_id = load_id or uuid.uuid4().hex
        self.errors: list[Exception] = []
        self._journal = Folder(
            warehouse.spark, f"{warehouse.root.path}/{JOURNAL_FOLDER}"
        )

    @contextmanager
    def step(self, layer: str, table_name: str | None = None) -> Iterator[Step]:
        """Time the enclosed block and write a journal entry. Errors are recorded and re-raised.

        Entries are written directly as files rather than by Spark jobs, so failures are recorded
        even when the cluster can no longer run jobs.
        """
        step = Step(self.load_id, layer, table_name, datetime.now(UTC).isoformat())
        start_time = time.monotonic()
        try:
            yield step
            step.status = "succeeded"
        except Exception as error:
            step.error = f"{type(error).__name__}: {error}"
            self.errors.append(error)
            raise
        finally:
            step.seconds = time.monotonic() - start_time
            self._journal.create_text(
                f"{uuid.uuid4().hex}.json", json.dumps(asdict(step))
            )
            log.info(
                "%s %s %s in %.1f s",
                layer,
                table_name or "layer",
                step.status,
                step.seconds,
            )


class Load(Run):
    """A resumable full load of a warehouse.

    Each table is published with its load ID, so a retry can determine the remaining tables from
    the warehouse alone. For work that should not be resumed, such as standalone checks, construct
    a `Load` directly; this leaves the record of the most recently started load unchanged.
    """

    def __init__(
        self, warehouse: Warehouse, load_date: date, load_id: str | None = None
    ):
        super().__init__(warehouse, load_id)
        self.load_date = load_date

    @classmethod
    def begin(cls, warehouse: Warehouse, load_date: date) -> "Load":
        """Start a load. Its rules use `load_date` as the current date, including on retries."""
        load = cls(warehouse, load_date)
        warehouse.publish(
            marks={LAST_LOAD: {"id": load.load_id, "date": load_date.isoformat()}}
        )
        return load

    @classmethod
    def resume(cls, warehouse: Warehouse) -> "Load":
        """Resume the most recently started load."""
        last_load = warehouse.mark(LAST_LOAD)
        if last_load is None:
            raise LookupError(f"no load was ever begun in {warehouse.root.path}")
        return cls(warehouse, date.fromisoformat(last_load["date"]), last_load["id"])

    def has_published(self, table: Table) -> bool:
        return self.warehouse.mark(table.full_name) == self.load_id

    def publish(self, *drafts: Draft) -> None:
        marks = {draft.table.full_name: self.load_id for draft in drafts}
        self.warehouse.publish(*drafts, marks=marks)


def read_journal(warehouse: Warehouse) -> DataFrame:
    """Read the journal, with one row per step of each load attempt."""
    return warehouse.spark.read.schema(JOURNAL_SCHEMA).json(
        warehouse.root.make(JOURNAL_FOLDER)
    )
