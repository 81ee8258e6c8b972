"""Writing a stream into the warehouse exactly once."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from smeltery.functions.amounts import total
from smeltery.scratch import short_lived_tables
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import Table


def warehouse_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    draft_batch: Callable[[DataFrame], Iterable[Draft]],
) -> DataStreamWriter:
    """Return a stream writer that publishes the drafts built from each micro-batch.

    Spark may replay the last batch after a restart. The batch ID is published atomically with the
    tables, so a replayed batch is either skipped or reprocessed in full. The checkpoint is stored
    in the warehouse under `name`. Intermediate tables are cleaned up after each batch.
    """
    progress_key = f"stream.{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.mark(progress_key)
        if last_batch_id is None or batch_id > last_batch_id:
            with short_lived_tables():
                warehouse.publish(
                    *draft_batch(batch_df), marks={progress_key: batch_id}
                )
        elif batch_id == last_batch_id:
            # A stateful query must still consume the whole batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than its tables"
            )

    checkpoint_path = f"{warehouse.root.path}/streams/{name}"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all available data, then stop. To run continuously, `start` the writer instead."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def draft_incremented_counters(
    warehouse: Warehouse, table: Table, key: str, increments_df: DataFrame
) -> Draft:
    """Add `increments_df` to a small table of counters by `key` and return the new draft."""
    aggregations = [total(name).alias(name) for name in table.columns if name != key]
    current = Draft(table, warehouse.paths_of(table))
    totals_df = (
        warehouse.read_draft(current)
        .unionByName(increments_df)
        .groupBy(key)
        .agg(*aggregations)
    )
    return replace(warehouse.write(table, totals_df), based_on=current.paths)
