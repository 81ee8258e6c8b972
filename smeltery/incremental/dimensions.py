"""Sync published dimensions with silver, preserving the surrogate keys that facts reference."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from smeltery.concurrency import run_concurrently
from smeltery.functions.keys import match_key
from smeltery.incremental.merges import INSERTED, KEPT, UPDATED
from smeltery.layers import gold
from smeltery.operators.joins import lookup
from smeltery.operators.ordering import number_rows
from smeltery.operators.rows import union_by_name
from smeltery.operators.sieve import bloom_semi_join
from smeltery.schemas import (
    CHANGES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    RETIRED_ROWS,
    SILVER,
    SourceTables,
)
from smeltery.scratch import materialize, materialize_with_metrics, short_lived_tables
from smeltery.warehouse.journal import Run
from smeltery.warehouse.store import Draft, Warehouse
from smeltery.warehouse.table import Table

RETIRED = "retired"


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table.

    `profiles` builds its rows from silver, and `order` is the sort order for assigning surrogate
    keys. `member` and `member_of_sale` return the natural key of a dimension row and a sales row.
    """

    label: str
    table: Table
    profiles: Callable[[SourceTables], DataFrame]
    order: Sequence[str]
    member: Callable[[], Column]
    member_of_sale: Callable[[], Column]

    @property
    def key(self) -> str:
        return f"{self.label}_key"


DIMENSIONS = (
    Dimension(
        "customer",
        DIM_CUSTOMER,
        gold.customer_profiles,
        gold.CUSTOMER_SORT_COLUMNS,
        partial(col, "customer_id"),
        partial(col, "sls_cust_id"),
    ),
    Dimension(
        "product",
        DIM_PRODUCT,
        gold.product_profiles,
        gold.PRODUCT_SORT_COLUMNS,
        partial(match_key, "product_number"),
        partial(match_key, "sls_prd_key"),
    ),
)


@dataclass(frozen=True)
class DimensionSync:
    """Unpublished result of syncing one dimension.

    `drafts` lists the dimension table's own draft first. `changes` holds the changed rows with
    their `member`. `reshaped` counts the rows inserted or retired for existing members, which are
    flagged in the `reshaped` column of `changes`.
    """

    drafts: Sequence[Draft]
    changes: DataFrame
    reshaped: int


def sync_dimensions(warehouse: Warehouse) -> None:
    """Atomically sync both dimensions with silver. Surrogate keys are never changed or reused."""
    with Run(warehouse).step("merge", "dimensions"), short_lived_tables():
        warehouse.publish(
            *(
                draft
                for sync in draft_dimension_syncs(warehouse)
                for draft in sync.drafts
            )
        )


def draft_dimension_syncs(warehouse: Warehouse) -> list[DimensionSync]:
    return run_concurrently(
        warehouse.spark,
        [
            partial(_draft_dimension_sync, warehouse, dimension)
            for dimension in DIMENSIONS
        ],
    )


def get_sync_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all current and retired dimension rows with their `outcome` since the full load."""
    outcome_dfs = []
    for dimension in DIMENSIONS:
        table = dimension.table
        current_df, retired_df, change_log_df = warehouse.read_together(
            table, RETIRED_ROWS[table.name], CHANGES[table.name]
        )
        all_rows_df = current_df.union(retired_df).join(
            change_log_df, dimension.key, "left"
        )
        outcome_dfs.append(
            all_rows_df.select(
                lit(dimension.label).alias("dimension"),
                col(dimension.key).alias("surrogate_key"),
                coalesce("outcome", lit(KEPT)).alias("outcome"),
                *current_df.drop(dimension.key).columns,
            )
        )
    return union_by_name(outcome_dfs)


def _draft_dimension_sync(warehouse: Warehouse, dimension: Dimension) -> DimensionSync:
    table, key = dimension.table, dimension.key
    retired_table = RETIRED_ROWS[table.name]
    change_log_table = CHANGES[table.name]
    target_df, retired_df, change_log_df = warehouse.read_together(
        table, retired_table, change_log_table
    )
    diff_df = _diff_dimension_rows(
        dimension, target_df, dimension.profiles(warehouse.read_layer(SILVER))
    )
    changes_df, metrics = materialize_with_metrics(
        diff_df, reshaped=count_if("reshaped")
    )
    if not metrics["rows"]:
        return DimensionSync([warehouse.appended(Draft(table, []))], changes_df, 0)

    max_key = target_df.union(retired_df).agg(F.max(key)).first()[0] or 0
    inserted_df = number_rows(
        changes_df.filter(isnull(key)).drop(key), key, dimension.order, max_key
    )
    existing_df = changes_df.filter(isnotnull(key))
    is_retired = col("outcome") == RETIRED
    keyed_df = existing_df.unionByName(inserted_df)
    # A row inserted since the full load keeps its "inserted" outcome when it is later updated.
    prior_inserts_df = change_log_df.filter(col("outcome") == INSERTED).withColumn(
        "outcome", lit(UPDATED)
    )
    log_entries_df = keyed_df.join(prior_inserts_df, [key, "outcome"], "left_anti")
    drafts = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.rewrite(
                table, existing_df.select(key), keyed_df.filter(~is_retired)
            ),
            lambda: warehouse.appended(
                warehouse.write(retired_table, existing_df.filter(is_retired))
            ),
            lambda: warehouse.rewrite(
                change_log_table, log_entries_df.select(key), log_entries_df
            ),
        ],
    )
    return DimensionSync(drafts, changes_df, metrics["reshaped"])


def _find_changed_members(combined_df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the members that may have changed.

    A member is unchanged if it has one target row and one source row with equal `values` hashes.
    """
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = xxhash64(*values, *map(isnull, values))
    is_unchanged = (
        (count("*") == 2) & (count_if("is_stored") == 1) & (bit_xor(row_hash) == 0)
    )
    members_df = combined_df.groupBy("member").agg(is_unchanged.alias("settled"))
    return materialize(members_df.filter(~col("settled")).select("member"))


def _diff_dimension_rows(
    dimension: Dimension, target_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return the rows to update, insert and retire, pairing each member's rows in key order.

    Rows are numbered with one range-partitioned sort, because a window partitioned by member
    could not split a skewed member across tasks.
    """
    source_df = materialize(source_df)
    combined_df = union_by_name(
        df.withColumns(
            {"member": dimension.member(), "is_stored": lit(df is target_df)}
        )
        for df in (target_df, source_df)
    )
    combined_df = bloom_semi_join(
        combined_df, _find_changed_members(combined_df, source_df.columns), ["member"]
    )
    numbered_df = number_rows(
        combined_df, "number", ["is_stored", "member", dimension.key, *dimension.order]
    )
    is_stored = col("is_stored")
    values = struct(*source_df.columns)
    offsets_df = numbered_df.groupBy("member").agg(
        F.min(when(is_stored, col("number"))).alias("first_stored"),
        F.min(when(~is_stored, col("number"))).alias("first_wanted"),
    )
    offset = when(is_stored, col("first_stored")).otherwise(col("first_wanted"))
    pairs_df = (
        lookup(numbered_df, offsets_df, "member", nulls_match=True)
        .groupBy("member", "first_stored", col("number") - offset)
        .agg(
            F.max(dimension.key).alias(dimension.key),
            F.max(when(is_stored, values)).alias("old"),
            F.max(when(~is_stored, values)).alias("new"),
        )
    )
    outcome = (
        when(isnull("old"), INSERTED).when(isnull("new"), RETIRED).otherwise(UPDATED)
    )
    row_count_changed = isnotnull("first_stored") & (outcome != UPDATED)
    return (
        pairs_df.filter(~col("old").eqNullSafe(col("new")))
        .withColumns(
            {
                "outcome": outcome,
                "reshaped": row_count_changed,
                "values": coalesce("new", "old"),
            }
        )
        .select("member", "outcome", "reshaped", dimension.key, "values.*")
    )
