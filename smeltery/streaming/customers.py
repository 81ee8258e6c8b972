"""Maintain a silver customer table from a stream of CRM records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull
from pyspark.sql.streaming import DataStreamWriter

from smeltery.layers.silver import clean_customers
from smeltery.schemas import CUSTOMERS, NULL_KEY_ROWS, SILVER
from smeltery.scratch import materialize
from smeltery.streaming.sink import warehouse_sink
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import BIGINT, Table

LIVE_CUSTOMERS = Table(
    "silver", "live_customers", {**SILVER[CUSTOMERS].columns, "records_seen": BIGINT}
)

# The state store holds one row per customer, so use RocksDB to keep it on disk and off the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_customers(records_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each customer's latest record into `LIVE_CUSTOMERS`, regardless of arrival order.

    Applies the same cleaning as a full load, as a streaming aggregation. There is no watermark:
    records are ranked by their own date, however late they arrive.
    """

    def draft_batch(batch_df: DataFrame) -> list[Draft]:
        updates_df = materialize(batch_df)
        return [
            warehouse.rewrite(LIVE_CUSTOMERS, updates_df.select("cst_id"), updates_df)
        ]

    latest_df = clean_customers(records_df, records_seen=count("*"))
    return warehouse_sink(latest_df, warehouse, "customers", draft_batch).outputMode(
        "update"
    )


def quarantine_null_keys(
    records_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Quarantine records with a null customer ID, which `upsert_customers` cannot process."""

    def draft_batch(batch_df: DataFrame) -> list[Draft]:
        return [warehouse.appended(warehouse.write(NULL_KEY_ROWS[CUSTOMERS], batch_df))]

    null_key_df = records_df.filter(isnull("cst_id"))
    return warehouse_sink(null_key_df, warehouse, "keyless_customers", draft_batch)
