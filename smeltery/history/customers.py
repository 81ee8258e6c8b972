"""SCD Type 2 customer dimension, with one row per customer and validity interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, lag, lead, row_number, struct

from smeltery.layers.silver import CUSTOMER_ATTRIBUTES, clean_customer_fields
from smeltery.operators.asof import join_as_of
from smeltery.operators.rows import filter_not_null
from smeltery.operators.versions import latest_per_key
from smeltery.warehouse.table import BIGINT, DATE, INT, TEXT, Table

CUSTOMER_HISTORY = Table(
    "gold",
    "dim_customer_history",
    {
        "cst_id": BIGINT,
        "version_no": INT,
        **dict.fromkeys(CUSTOMER_ATTRIBUTES, TEXT),
        "valid_from": DATE,
        "valid_to": DATE,
    },
)


def build_customer_history(records: DataFrame) -> DataFrame:
    """Build contiguous validity intervals per customer from raw CRM records.

    The latest interval is open-ended. A record that is unchanged after cleaning does not start a
    new version. Records are deduplicated to one per customer and day before the shuffle, so each
    window partition is bounded by the number of days.
    """
    key_cols = ["cst_id", "cst_create_date"]
    daily_records = latest_per_key(
        filter_not_null(records, *key_cols), key_cols, CUSTOMER_ATTRIBUTES
    )
    window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    return (
        clean_customer_fields(daily_records)
        .withColumn("_unchanged", attributes.eqNullSafe(lag(attributes).over(window)))
        .filter(~col("_unchanged"))
        .select(
            "cst_id",
            row_number().over(window).alias("version_no"),
            *CUSTOMER_ATTRIBUTES,
            col("cst_create_date").alias("valid_from"),
            date_sub(lead("cst_create_date").over(window), 1).alias("valid_to"),
        )
    )


def join_customer_asof(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each silver order line to the customer version valid on its order date."""
    versions = history.withColumnRenamed("cst_id", "sls_cust_id").select(
        "sls_cust_id", "valid_from", "version_no", "cst_marital_status", "cst_gndr"
    )
    order_lines = sales.select(
        "sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales"
    )
    return join_as_of(
        order_lines, versions, on="sls_cust_id", day="sls_order_dt", start="valid_from"
    )
