"""Expose published tables to Spark SQL under names such as `gold.fact_sales`.

Each table is registered as a catalog view over its current directories, so dropping a view deletes
no data and replacing one is atomic.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from smeltery.operators.sieve import Sieve
from smeltery.warehouse.parts import split_generations, group_tombstones_by_key
from smeltery.warehouse.table import Table


def register_view(
    spark: SparkSession, prefix: str, table: Table, folder: str, paths: Sequence[str]
) -> str:
    """Create or update view `<prefix><layer>.<name>` over `paths` in `folder`; return its name."""
    database = f"{prefix}{table.layer}"
    view_name = f"{database}.{table.name}"
    if not spark.catalog.databaseExists(database):
        location = folder.rpartition("/")[0].replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    spark.sql(
        f"{command} VIEW {view_name} AS {_build_view_sql(spark, table, folder, paths)}"
    )
    return view_name


def _build_view_sql(
    spark: SparkSession, table: Table, folder: str, paths: Sequence[str]
) -> str:
    """Build the view query, exposing partition columns so that filters can prune partitions."""
    column_types = {
        column.name: column.dataType.simpleString() for column in table.schema
    }
    column_types |= dict.fromkeys(table.folders, "string")
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in column_types.items()
        )
        return f"SELECT {null_columns} WHERE false"

    def parquet_source(*subpaths: str) -> str:
        return "parquet.`{}/{{{}}}`".format(
            folder.replace("`", "``"), ",".join(subpaths)
        )

    select_list = ", ".join(
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in column_types.items()
    )
    # Spark's partition discovery only works under a single root path.
    rows_sql = " UNION ALL ".join(
        f"SELECT {select_list}, {sequence_number} AS _added FROM {source}"
        for sequence_number, data_paths in split_generations(paths)
        for source in (
            map(parquet_source, data_paths)
            if table.folders
            else [parquet_source(*data_paths)]
        )
    )
    for key, tombstones in group_tombstones_by_key(paths).items():
        tombstones_sql = " UNION ALL ".join(
            f"SELECT *, {sequence_number} AS _removed FROM {parquet_source(path)}"
            for sequence_number, path in tombstones
        )
        rows_sql = _exclude_superseded_sql(
            rows_sql, tombstones_sql, key, Sieve.of(spark.sql(tombstones_sql), key)
        )
    return f"SELECT * EXCEPT (_added) FROM ({rows_sql})"


def _exclude_superseded_sql(
    rows_sql: str, tombstones_sql: str, key: Sequence[str], bloom_filter: Sieve | None
) -> str:
    """Build SQL to drop rows with a later tombstone. `bloom_filter` lets most rows skip the join."""
    join_condition = " AND ".join(f"kept.`{name}` <=> gone.`{name}`" for name in key)
    anti_join_clause = f"AS kept ANTI JOIN ({tombstones_sql}) AS gone ON {join_condition} AND _added < _removed"
    if bloom_filter is None:
        return f"SELECT * FROM ({rows_sql}) {anti_join_clause}"
    bitmap_sql = f"SELECT {bloom_filter.word} AS _word, bit_or({bloom_filter.bits}) AS _bits FROM ({tombstones_sql})"
    probe_sql = (
        f"SELECT /*+ BROADCAST(words) */ tried.* FROM ({rows_sql}) AS tried "
        f"LEFT JOIN ({bitmap_sql} GROUP BY ALL) AS words ON {bloom_filter.word} = _word"
    )
    return (
        f"{probe_sql} WHERE NOT {bloom_filter.caught} "
        f"UNION ALL SELECT * FROM ({probe_sql} WHERE {bloom_filter.caught}) {anti_join_clause}"
    )
