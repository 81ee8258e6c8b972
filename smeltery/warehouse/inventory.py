"""Inspect warehouse contents: table row counts and obsolete version directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from smeltery.operators.rows import create_small_df, union_by_name
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.table import TEXT, Table


def count_table_rows(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Count the rows currently visible to readers in each of `tables` by scanning its files."""
    tables_df = create_small_df(
        warehouse.spark,
        {"layer": TEXT, "table_name": TEXT},
        [(table.layer, table.name) for table in tables],
    )
    row_dfs = [
        warehouse.read(table).select(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(True).alias("stored"),
        )
        for table in tables
    ]
    return (
        union_by_name([tables_df, *row_dfs])
        .groupBy("layer", "table_name")
        .agg(count("stored").alias("row_count"))
    )


def find_obsolete_folders(warehouse: Warehouse) -> list[str]:
    """List version directories not referenced by the latest release, without deleting them."""
    referenced_folders = {
        f"{warehouse.folder_of(table)}/{path.partition('/')[0]}"
        for table in warehouse.tables()
        for path in warehouse.paths_of(table)
    }
    return [
        folder
        for folder in warehouse.root.matches("*/*/v-*")
        if folder not in referenced_folders
    ]
