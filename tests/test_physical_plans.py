"""Tests for the physical plans of queries that must scale to large tables."""

import pytest

from smeltery.identity.jobs import customer_duplicate_candidates
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.layers.star import build_star_from_snapshot
from smeltery.reports import jobs as reports
from smeltery.schemas import FACT_SALES
from tests.support import get_executed_plan


def test_sales_cleaning_uses_no_shuffle_or_python_udf(spark, awkward):
    plan = get_executed_plan(build_silver_from_snapshot(spark, awkward).sales)
    assert "Exchange" not in plan and "Python" not in plan


def test_customer_deduplication_partially_aggregates_before_single_shuffle(
    spark, awkward
):
    post_shuffle, pre_shuffle = get_executed_plan(
        build_silver_from_snapshot(spark, awkward).customers
    ).split("Exchange ")
    assert "Window" not in post_shuffle and "partial_max" in pre_shuffle
    assert "PushedFilters: [IsNotNull(cst_id)]" in pre_shuffle


def test_only_small_dimensions_are_broadcast(spark, shuffling, awkward):
    broadcast_plan, shuffle_plan = (
        get_executed_plan(
            build_star_from_snapshot(session, awkward).sales(*FACT_SALES.columns)
        )
        for session in (spark, shuffling)
    )
    assert (
        broadcast_plan.count("BroadcastHashJoin") == 2
        and "hashpartitioning" not in broadcast_plan
    )
    assert "Broadcast" not in shuffle_plan and "first_name" not in shuffle_plan


@pytest.mark.parametrize(
    "report",
    [reports.product_abc_classes, reports.customer_rfm_scores, reports.product_report],
)
def test_global_rankings_avoid_single_partition(shuffling, awkward, report):
    assert "SinglePartition" not in get_executed_plan(report(shuffling, awkward))


def test_report_prunes_unused_columns(spark, awkward):
    plan = get_executed_plan(reports.rolling_active_customers(spark, awkward))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<sls_cust_id:bigint,sls_order_dt:int>" in plan


def test_duplicate_candidates_use_sort_merge_join_without_broadcast(spark, awkward):
    plan = get_executed_plan(customer_duplicate_candidates(spark, awkward))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
