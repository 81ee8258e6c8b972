"""Snapshots: directories that store each source table, typed but uncleaned, as `<name>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import CUSTOMERS, PRODUCTS, SALES, SOURCE_COLUMNS, SourceTables
from smeltery.warehouse.table import BIGINT, DATE, TEXT, to_struct_type

# As-of date of a snapshot when the caller does not specify a load date.
DEFAULT_LOAD_DATE = date(2025, 12, 31)

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
EXTRACT_LINES = "extract_lines"
EXTRACT_CORRECTIONS = "extract_corrections"
DELTAS = {CUSTOMERS: CUSTOMER_DELTA, PRODUCTS: PRODUCT_DELTA, SALES: SALES_DELTA}

# Schemas for the six source tables, their daily delta extracts, the raw lines of a CSV delivery,
# and the corrections submitted for some of those lines.
SNAPSHOT_COLUMNS = {
    **SOURCE_COLUMNS,
    **{
        delta: {**SOURCE_COLUMNS[name], "extract_date": DATE}
        for name, delta in DELTAS.items()
    },
    EXTRACT_LINES: {
        "file_name": TEXT,
        "source_name": TEXT,
        "line_no": BIGINT,
        "line_text": TEXT,
    },
    EXTRACT_CORRECTIONS: {
        "correction_id": BIGINT,
        "file_name": TEXT,
        "line_no": BIGINT,
        "line_text": TEXT,
    },
}

# Input size limit per micro-batch; a larger backlog is split across several batches.
BYTES_PER_BATCH = 512 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(to_struct_type(SNAPSHOT_COLUMNS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def read_sources(spark: SparkSession, folder: str) -> SourceTables:
    """Return the six source tables of a snapshot, which serve as the bronze layer."""
    return SourceTables(lambda name: read_table(spark, folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table as a file stream that also picks up files added later."""
    reader = spark.readStream.schema(to_struct_type(SNAPSHOT_COLUMNS[name]))
    # Use a glob pattern: without one, the file source accepts a directory but not a single file.
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        f"{folder}/{{{name}.parquet}}"
    )
