"""Erase the personal data of long-inactive customers while retaining their sales and keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from smeltery.concurrency import run_concurrently
from smeltery.functions.keys import match_key, without_erp_prefix, without_hyphens
from smeltery.operators.joins import flag_missing, semi_join, anti_join, lookup
from smeltery.operators.rows import union_by_name, filter_not_null
from smeltery.schemas import (
    BRONZE,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMER,
    FACT_SALES,
    LOCATIONS,
    RETIRED_ROWS,
    SALES,
    SILVER,
)
from smeltery.scratch import materialize, materialize_with_metrics, short_lived_tables
from smeltery.warehouse.journal import Run
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import Table

TABLES_TO_DELETE_FROM = [
    layer[name]
    for layer in (BRONZE, SILVER)
    for name in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
]
TABLES_TO_ANONYMIZE = [DIM_CUSTOMER, RETIRED_ROWS[DIM_CUSTOMER.name]]


@dataclass(frozen=True)
class ErasureResult:
    """Per-customer erasure report, plus directories from earlier runs that still hold the data."""

    report: DataFrame
    folders_to_delete: Sequence[str]


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> ErasureResult:
    """Atomically erase customers with no record or order dated on or after `cutoff`.

    Deletes their CRM records from bronze and silver, along with ERP rows whose keys belong only to
    erased customers. Their dimension rows are nulled out except for the surrogate key and ID.
    The tables are fully rewritten rather than merged. Superseded directories written by this run
    are deleted; those from earlier runs are only reported.
    Exports, history tables and data quality results are not modified and must be regenerated.
    """
    tables = [
        table
        for table in TABLES_TO_DELETE_FROM + TABLES_TO_ANONYMIZE
        if warehouse.has(table)
    ]
    with Run(warehouse).step("erasure"), short_lived_tables() as retain:
        customers_df = union_by_name(
            warehouse.read(layer[CUSTOMERS]) for layer in (BRONZE, SILVER)
        )
        active_ids = union_by_name(
            [
                customers_df.filter(col("cst_create_date") >= cutoff).select("cst_id"),
                warehouse.read(SILVER[SALES])
                .filter(col("sls_order_dt") >= cutoff)
                .select(col("sls_cust_id").alias("cst_id")),
            ]
        )
        all_ids = filter_not_null(customers_df, "cst_id").select("cst_id").distinct()
        inactive_ids, metrics = materialize_with_metrics(anti_join(all_ids, active_ids))
        crm_keys = customers_df.select(
            "cst_id", match_key("cst_key").alias("_key")
        ).distinct()
        exclusive_keys = materialize(
            anti_join(
                semi_join(crm_keys, inactive_ids),
                anti_join(crm_keys, inactive_ids).select("_key"),
            )
        )
        report_df = retain(
            _build_erasure_report(warehouse, inactive_ids, exclusive_keys)
        )
        if metrics["rows"]:
            tasks = [
                partial(_draft_erasure, warehouse, table, inactive_ids, exclusive_keys)
                for table in tables
            ]
            warehouse.publish(*run_concurrently(warehouse.spark, tasks))
    return ErasureResult(
        report_df,
        [folder for table in tables for folder in warehouse.discard_superseded(table)],
    )


def _crm_key_for_erp_table(table: Table) -> Column:
    """Return the join key that matches an ERP table's rows to CRM customers."""
    normalize = {DEMOGRAPHICS: without_erp_prefix, LOCATIONS: without_hyphens}[
        table.name
    ]
    return match_key(normalize(col("cid")) if table.layer == "bronze" else "cid").alias(
        "_key"
    )


def _draft_erasure(
    warehouse: Warehouse, table: Table, ids: DataFrame, own_keys: DataFrame
) -> Draft:
    current = Draft(table, warehouse.paths_of(table))
    df = warehouse.read_draft(current, *table.tracking)
    if table in TABLES_TO_ANONYMIZE:
        pii_columns = df.drop("customer_key", "customer_id").columns
        df = flag_missing(df, ids.toDF("customer_id"), "_stays")
        df = df.withColumns(
            {name: when(col("_stays"), col(name)) for name in pii_columns}
        )
    elif table.name == CUSTOMERS:
        df = anti_join(df, ids)
    else:
        df = anti_join(
            df.select("*", _crm_key_for_erp_table(table)), own_keys.select("_key")
        )
    return replace(warehouse.write(table, df), based_on=current.paths)


def _build_erasure_report(
    warehouse: Warehouse, ids: DataFrame, own_keys: DataFrame
) -> DataFrame:
    crm_df = warehouse.read(BRONZE[CUSTOMERS]).select(
        "cst_id", lit(1).alias("crm_rows")
    )
    count_dfs = [ids, semi_join(crm_df, ids)]
    for name, count_column in (
        (DEMOGRAPHICS, "demographic_rows"),
        (LOCATIONS, "location_rows"),
    ):
        erp_by_key = warehouse.read(BRONZE[name]).groupBy(
            _crm_key_for_erp_table(BRONZE[name])
        )
        count_dfs.append(
            lookup(
                own_keys,
                erp_by_key.agg(count("*").alias(count_column)),
                "_key",
                "inner",
            )
        )
    dim_df, fact_df = warehouse.read_together(DIM_CUSTOMER, FACT_SALES)
    surrogate_keys = semi_join(
        dim_df.select(col("customer_id").alias("cst_id"), "customer_key"), ids
    )
    fact_counts = fact_df.groupBy("customer_key").agg(count("*").alias("fact_rows"))
    count_dfs.append(surrogate_keys.join(fact_counts, "customer_key", "left"))

    def sum_or_zero(count_column: str) -> Column:
        return zeroifnull(F.sum(count_column)).alias(count_column)

    return (
        union_by_name(count_dfs)
        .groupBy(col("cst_id").alias("customer_id"))
        .agg(
            *map(sum_or_zero, ["crm_rows", "demographic_rows", "location_rows"]),
            sort_array(collect_list("customer_key")).alias("customer_keys"),
            sum_or_zero("fact_rows"),
        )
    )
