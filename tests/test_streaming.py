"""Streams give the batch result however their rows are cut up, also across crashes."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from smeltery.schemas import CUSTOMERS, NULL_KEY_ROWS, REJECTED_LINES, SALES
from smeltery.scratch import scratch_path
from smeltery.session import clone_session
from smeltery.sources.snapshot import EXTRACT_LINES, SALES_DELTA, stream_table
from smeltery.streaming import jobs
from smeltery.streaming.customers import LIVE_CUSTOMERS, upsert_customers
from smeltery.streaming.sales import COUNTED_LINES, filter_new_lines
from smeltery.streaming.sink import run_available_now
from smeltery.warehouse.store import Warehouse
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    get_executed_plan,
    write_rows,
)

STREAMED_TABLES = {
    jobs.stream_bronze_ingest: EXTRACT_LINES,
    jobs.stream_customer_upsert: CUSTOMERS,
    jobs.stream_fact_sales: SALES,
    jobs.stream_daily_revenue: SALES,
    jobs.stream_quality_monitor: SALES_DELTA,
}


def make_failing_publish(after_publishing: bool):
    """A stand-in for `Warehouse.publish` that fails before Spark can record the batch as done."""
    publish = Warehouse.publish

    def crash(warehouse, *drafts, marks):
        if after_publishing:
            publish(warehouse, *drafts, marks=marks)
        raise OSError("lost the connection")

    return crash


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_stream_survives_crashes_around_publishing(
    spark, warehouse, awkward, awkward_rows, tmp_path, monkeypatch, job
):
    streamed = STREAMED_TABLES[job]
    folder = tmp_path / "snapshot"
    for name, rows in awkward_rows.items():
        if name != streamed:
            write_rows(folder / f"{name}.parquet", name, rows)
    rows = random.Random(5).sample(awkward_rows[streamed], len(awkward_rows[streamed]))

    def deliver(part: int) -> None:
        write_rows(
            folder / f"{streamed}.parquet" / f"{part}.parquet", streamed, rows[part::3]
        )

    def run():
        return job(spark, str(folder), warehouse.root.path)

    deliver(0)
    run()
    deliver(1)
    for after_publishing in (False, True):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "publish", make_failing_publish(after_publishing))
            run()
    deliver(2)

    assert_same_rows(run(), get_expected_rows(job.__name__, awkward))
    if streamed == EXTRACT_LINES:
        assert_same_rows(
            warehouse.read(REJECTED_LINES), get_expected_rows("bronze_rejects", awkward)
        )
    if streamed == CUSTOMERS:
        keyless = [row for row in rows if row[0] is None]
        assert_same_rows(warehouse.read(NULL_KEY_ROWS[CUSTOMERS]), keyless)


def test_a_small_batch_does_not_shuffle_the_counted_lines(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"})
    warehouse = Warehouse(session, str(tmp_path))

    def lines(start: int, end: int):
        typed = (
            col("id").cast(each.dataType).alias(each.name)
            for each in COUNTED_LINES.schema
        )
        numbers = session.range(start, end, numPartitions=1).select(*typed)
        return numbers.withColumn(
            "order_quarter", (numbers.order_quarter / 30_000).cast("int")
        )

    warehouse.replace(COUNTED_LINES, lines(0, 50_000))
    fresh = filter_new_lines(warehouse, lines(49_990, 50_005))
    assert_same_rows(fresh, lines(50_000, 50_005))
    assert not any("quarter=0" in path for path in fresh.inputFiles())
    (semi_join,) = [
        line for line in get_executed_plan(fresh).splitlines() if "LeftSemi" in line
    ]
    assert "BroadcastHashJoin" in semi_join


def test_scratch_space_does_not_grow_with_the_batches(shuffling, warehouse, tmp_path):
    for batch in range(10):
        record = batch % 2, "KV", "Ann", f"Berg {batch}", "S", "F", None
        write_rows(
            tmp_path / f"{CUSTOMERS}.parquet" / f"{batch}.parquet", CUSTOMERS, [record]
        )
    scratch = Path(urlsplit(scratch_path(shuffling, "rows")).path).parent
    before = set(scratch.glob("rows-*"))
    run_available_now(
        upsert_customers(
            stream_table(shuffling, str(tmp_path), CUSTOMERS, 1), warehouse
        )
    )
    assert (
        warehouse.mark("stream.customers") == 9
        and set(scratch.glob("rows-*")) == before
    )
    latest = warehouse.read(LIVE_CUSTOMERS).select("cst_lastname", "records_seen")
    assert_same_rows(latest, [("Berg 8", 5), ("Berg 9", 5)])
