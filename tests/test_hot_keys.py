"""Data skew tests: jobs with small outputs must stay fast when a hot key could cause fan-out."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from smeltery.history.jobs import fact_sales_asof_cost
from smeltery.identity.jobs import customer_identity_clusters
from smeltery.layers.gold import customer_profiles
from smeltery.layers.silver import build_silver_from_snapshot
from smeltery.quality.jobs import dq_customer_conflicts, dq_dimension_fanout
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from smeltery.session import clone_session
from tests.support import assert_same_rows, write_snapshot

HOT_KEY_ROW_COUNT = 100_000


def customer(customer_id: int) -> tuple:
    return customer_id, "KV1", "Ann", "Berg", "S", "F", date(2024, 1, 1)


def test_hot_key_in_both_erp_tables_is_counted_without_join_explosion(spark, tmp_path):
    tables = {
        CUSTOMERS: [customer(1)],
        DEMOGRAPHICS: [("KV1", None, "M")] * HOT_KEY_ROW_COUNT,
        LOCATIONS: [("KV-1", "DE")] * HOT_KEY_ROW_COUNT,
    }
    snapshot_dir = write_snapshot(tmp_path, tables)
    assert_same_rows(
        dq_dimension_fanout(spark, snapshot_dir),
        [("customer", "1", HOT_KEY_ROW_COUNT**2, 0, 0)],
    )
    assert_same_rows(
        dq_customer_conflicts(spark, snapshot_dir), [(1, "gender", ["Female", "Male"])]
    )


def test_key_shared_by_all_customers_forms_single_cluster(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path, {CUSTOMERS: map(customer, range(HOT_KEY_ROW_COUNT))}
    )
    grouped_clusters = customer_identity_clusters(spark, snapshot_dir).groupBy(
        "master_id", "cluster_size"
    )
    assert_same_rows(
        grouped_clusters.count(), [(0, HOT_KEY_ROW_COUNT, HOT_KEY_ROW_COUNT)]
    )


def test_asof_cost_join_handles_hot_product_key(spark, tmp_path):
    costs = [
        (datetime(2020, 1, 1) + timedelta(n % 2000), n % 2000)
        for n in range(HOT_KEY_ROW_COUNT)
    ]
    tables = {
        PRODUCTS: [
            (1, "AA-BB-P1", "Tent", cost, "M", day, None) for day, cost in costs
        ],
        SALES: [
            ("W", "P1", 1, int(f"{day:%Y%m%d}"), 0, 0, 0, 1, cost + 5)
            for day, cost in costs
        ],
    }
    sales_with_cost_df = fact_sales_asof_cost(spark, write_snapshot(tmp_path, tables))
    assert_same_rows(
        sales_with_cost_df.groupBy("margin").count(), [(5, HOT_KEY_ROW_COUNT)]
    )


def test_dimension_fanout_from_hot_erp_key_is_spread_across_partitions(spark, tmp_path):
    tables = {
        CUSTOMERS: [customer(1)],
        DEMOGRAPHICS: [("KV1", None, "M")] * 1500,
        LOCATIONS: [("KV-1", "DE")] * 1500,
    }
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "16"})
    profiles_df = customer_profiles(
        build_silver_from_snapshot(session, write_snapshot(tmp_path, tables))
    )
    partition_sizes = [
        row["count"]
        for row in profiles_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500**2 and max(partition_sizes) < 1500**2 / 5
