"""Incremental loads give the same tables for sequential, out-of-order and replayed extracts."""

from datetime import date, datetime
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from smeltery.incremental import dimensions, stable_keys
from smeltery.incremental.dimensions import get_sync_outcomes
from smeltery.incremental.jobs import catalog_follows_loads, gold_fact_incremental
from smeltery.incremental.mart import MONTHLY_PRODUCTS, build_mart
from smeltery.incremental.merges import KEPT, MERGE_SPECS, merge_delta
from smeltery.incremental.star import update_star
from smeltery.layers.silver import clean_sales, build_silver_from_snapshot
from smeltery.layers.star import PublishedStar
from smeltery.operators.ordering import number_rows
from smeltery.operators.rows import create_small_df
from smeltery.plans.silver_load import load_silver
from smeltery.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DIM_CUSTOMER,
    NULL_KEY_ROWS,
    PRODUCTS,
    SALES,
    SILVER,
    STAR,
)
from smeltery.sources.snapshot import (
    CUSTOMER_DELTA,
    EXTRACT_LINES,
    PRODUCT_DELTA,
    SALES_DELTA,
    read_sources,
    read_table,
)
from smeltery.warehouse.journal import Load
from tests.awkward import EXTRACT_DATES
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    create_table_df,
    write_snapshot,
)

FIRST, SECOND, THIRD = EXTRACT_DATES


@pytest.mark.parametrize(
    ("name", "delta_name", "spec"),
    [
        (CUSTOMERS, CUSTOMER_DELTA, "merge_customers"),
        (PRODUCTS, PRODUCT_DELTA, "merge_product_versions"),
        (SALES, SALES_DELTA, "merge_sales_orders"),
    ],
)
def test_merge_is_order_independent_and_idempotent(
    spark, warehouse, awkward, name, delta_name, spec
):
    warehouse.replace(BRONZE[name], read_table(spark, awkward, name))
    warehouse.replace(SILVER[name], build_silver_from_snapshot(spark, awkward)[name])
    delta_df = read_table(spark, awkward, delta_name)
    for extract_date in (FIRST, THIRD, SECOND):
        merge_delta(
            warehouse, name, delta_df.filter(col("extract_date") == extract_date)
        )

    paths_before = warehouse.paths_of(SILVER[name])
    merge_delta(warehouse, name, delta_df)
    assert warehouse.paths_of(SILVER[name]) == paths_before

    if name == CUSTOMERS:
        merged_df = warehouse.read(SILVER[name], "extract_date", "outcome").fillna(
            {"outcome": KEPT}
        )
    else:
        merged_df = warehouse.read(SILVER[name], "extract_date")
    assert_same_rows(merged_df, get_expected_rows(spec, awkward))
    null_key_df = delta_df.filter(isnull(MERGE_SPECS[name][0]))
    assert_same_rows(warehouse.read(NULL_KEY_ROWS[name], "extract_date"), null_key_df)


def test_product_merge_requires_bronze_table(spark, warehouse, awkward):
    warehouse.replace(
        SILVER[PRODUCTS], build_silver_from_snapshot(spark, awkward).products
    )
    with pytest.raises(LookupError):
        merge_delta(warehouse, PRODUCTS, read_table(spark, awkward, PRODUCT_DELTA))


def test_mart_updates_when_order_changes_month_and_reverts(spark, warehouse):
    def make_sales_row(order_number: str, date_code: int) -> tuple:
        return order_number, "p1", 1, date_code, date_code, date_code, 10, 2, 5

    def merge_and_read_mart(*delta_row):
        merge_delta(warehouse, SALES, create_table_df(spark, SALES_DELTA, [delta_row]))
        return warehouse.read(MONTHLY_PRODUCTS)

    def make_mart_row(month: int, restated: bool) -> tuple:
        return date(2024, month, 1), "P1", 1, 2, 10, restated

    sales_df = create_table_df(
        spark, SALES, [make_sales_row("A", 20240115), make_sales_row("B", 20240215)]
    )
    warehouse.replace(SILVER[SALES], clean_sales(sales_df))
    build_mart(warehouse)
    files = warehouse.read(MONTHLY_PRODUCTS).inputFiles()
    (january_file,) = [path for path in files if "month=2024-01" in path]

    assert_same_rows(
        merge_and_read_mart(*make_sales_row("B", 20240315), FIRST),
        [make_mart_row(1, False), make_mart_row(3, True)],
    )
    reverted_df = merge_and_read_mart(*make_sales_row("B", 20240220), SECOND)
    assert_same_rows(reverted_df, [make_mart_row(1, False), make_mart_row(2, False)])
    assert january_file in reverted_df.inputFiles()


def test_merge_after_full_load_does_not_reuse_stale_mart(spark, warehouse, awkward):
    build_mart(warehouse)
    load_silver(Load.begin(warehouse, FIRST), read_sources(spark, awkward), [SALES])
    merge_delta(warehouse, SALES, read_table(spark, awkward, SALES_DELTA))
    expected = get_expected_rows("monthly_mart_incremental", awkward)
    assert_same_rows(warehouse.read(MONTHLY_PRODUCTS), expected)


def test_repeated_star_update_writes_no_files(spark, warehouse, awkward):
    gold_fact_incremental(spark, awkward, warehouse.root.path)
    paths_before = [warehouse.paths_of(table) for table in STAR]
    update_star(warehouse)
    assert [warehouse.paths_of(table) for table in STAR] == paths_before


def test_daily_key_assignment_and_backfill_match_batch_results(
    spark, warehouse, awkward
):
    stable_keys.assign_customer_keys(warehouse, read_table(spark, awkward, CUSTOMERS))
    stable_keys.write_stable_fact(
        warehouse, build_silver_from_snapshot(spark, awkward).sales
    )
    before_df = warehouse.read(stable_keys.STABLE_FACT)

    delta_df = read_table(spark, awkward, CUSTOMER_DELTA)
    for extract_date in (FIRST, SECOND, THIRD, FIRST):
        stable_keys.assign_customer_keys(
            warehouse, delta_df.filter(col("extract_date") == extract_date)
        )
        stable_keys.backfill_late_customer_keys(warehouse)

    keys_df, after_df = warehouse.read_together(
        stable_keys.CUSTOMER_KEYS, stable_keys.STABLE_FACT
    )
    assert_same_rows(keys_df, get_expected_rows("dim_customer_stable_keys", awkward))
    late_lines_df = stable_keys.get_late_customer_lines(warehouse)
    assert_same_rows(
        late_lines_df, get_expected_rows("fact_late_customer_repair", awkward)
    )
    assert_same_rows(after_df.drop("customer_key"), before_df.drop("customer_key"))
    resolved_files = {
        path for path in before_df.inputFiles() if "awaiting=false" in path
    }
    assert resolved_files and resolved_files <= set(after_df.inputFiles())


def test_merge_writes_only_changed_rows(spark, warehouse):
    def make_customer_rows(ids: range, year: int) -> list[tuple]:
        return [(n, f"KV{n}", "Ann", "Berg", "S", "F", date(year, 1, 1)) for n in ids]

    table = SILVER[CUSTOMERS]
    before_df = warehouse.replace(
        table,
        create_table_df(
            spark, CUSTOMERS, make_customer_rows(range(8000), 2020)
        ).repartition(16),
    )
    delta_rows = [(*row, FIRST) for row in make_customer_rows(range(0, 8000, 80), 2021)]
    merge_delta(
        warehouse, CUSTOMERS, create_table_df(spark, CUSTOMER_DELTA, delta_rows)
    )

    after_df = warehouse.read(table)
    new_files = map(unquote, set(after_df.inputFiles()) - set(before_df.inputFiles()))
    # 100 upserted records, plus the 100 ids of the rows they supersede.
    assert (
        len(before_df.inputFiles()) == 16
        and spark.read.parquet(*new_files).count() == 200
    )
    assert_same_rows(
        after_df.groupBy(F.year("cst_create_date")).count(), [(2020, 7900), (2021, 100)]
    )


@pytest.fixture
def small_shop(tmp_path) -> str:
    """Write a small synthetic snapshot with deltas and return its path.

    The deltas update Ann's marital status, add Bo as a late-arriving customer, raise the cost
    of P1 and renumber P2 to P3.
    """

    def make_product_row(
        prd_id: int, product_number: str, cost: int, year: int
    ) -> tuple:
        return (
            prd_id,
            f"AA-BB-{product_number}",
            "Tent",
            cost,
            "M",
            datetime(year, 1, 1),
            None,
        )

    def make_sales_row(
        order_number: str, product_number: str, customer_id: int, quantity: int
    ) -> tuple:
        return (
            order_number,
            product_number,
            customer_id,
            20240101,
            0,
            0,
            10 * quantity,
            quantity,
            10,
        )

    csv_lines = ["header", "W9,P9,9,20240101,0,0,7,1,7"]
    tables = {
        CUSTOMERS: [(5, "KV5", "Ann", "Berg", "S", "F", date(2020, 1, 1))],
        CUSTOMER_DELTA: [
            (5, "KV5", "Ann", "Berg", "M", "F", FIRST, FIRST),
            (3, "KV3", "Bo", "Berg", "M", "M", FIRST, FIRST),
        ],
        PRODUCTS: [
            make_product_row(1, "P1", 4, 2020),
            make_product_row(2, "P2", 1, 2021),
        ],
        PRODUCT_DELTA: [
            (*make_product_row(3, "P1", 6, 2026), FIRST),
            (*make_product_row(2, "P3", 1, 2021), FIRST),
        ],
        CATEGORIES: [("AA_BB", "Shelter", "Tents", "No")],
        SALES: [
            make_sales_row("W1", "P1", 5, 1),
            make_sales_row("W2", "P1", 3, 2),
            make_sales_row("W3", "P2", 5, 3),
        ],
        SALES_DELTA: [(*make_sales_row("W4", "P3", 5, 4), FIRST)],
        EXTRACT_LINES: [
            ("sales.csv", "sales_details", *line) for line in enumerate(csv_lines, 1)
        ],
    }
    return write_snapshot(tmp_path / "shop", tables)


def test_dimension_updates_preserve_surrogate_keys(spark, warehouse, small_shop):
    gold_fact_incremental(spark, small_shop, warehouse.root.path)
    columns = (
        "order_number customer_key marital_status product_key product_cost".split()
    )
    assert_same_rows(
        PublishedStar(warehouse).sales(*columns),
        [
            ("W1", 1, "Married", 1, 6),
            ("W2", 2, "Married", 1, 6),
            ("W3", 1, "Married", None, None),
            ("W4", 1, "Married", 3, 1),
        ],
    )
    outcomes = {
        "customer": ["updated", "inserted"],
        "product": ["updated", "retired", "inserted"],
    }
    assert_same_rows(
        get_sync_outcomes(warehouse).select("dimension", "surrogate_key", "outcome"),
        [
            (dimension, *entry)
            for dimension in outcomes
            for entry in enumerate(outcomes[dimension], 1)
        ],
    )


def test_catalog_reflects_each_load_stage(spark, small_shop):
    assert_same_rows(
        catalog_follows_loads(spark, small_shop, prefix="shop_"),
        [
            (1, None, "Shelter", 1, 20, 8),
            (1, "Single", "Shelter", 2, 40, 7),
            (2, "Married", "Shelter", 3, 70, 22),
            (2, "Married", None, 1, 30, 0),
            (3, None, None, 1, 7, 0),
        ],
    )


def test_dimension_diff_sorts_and_compares_only_changed_members(spark, monkeypatch):
    def create_customers_df(names_by_key: dict):
        rows = [
            (key, key, "KV", *name, *[None] * 5) for key, name in names_by_key.items()
        ]
        return create_small_df(spark, DIM_CUSTOMER.columns, rows)

    def spy_number_rows(df, *args):
        compared_members.update(row.member for row in df.collect())
        return number_rows(df, *args)

    compared_members = set()
    monkeypatch.setattr(dimensions, "number_rows", spy_number_rows)
    # The names are synthetic test data.
    target_df = create_customers_df(
        {1: ("Ann", "Berg"), 2: ("Lind", None), 3: ("Cy", "Moss")}
    )
    source_df = create_customers_df(
        {1: ("Ann", "Berg"), 2: (None, "Lind"), 4: ("Di", "Ito")}
    )
    diff_df = dimensions._diff_dimension_rows(
        dimensions.DIMENSIONS[0], target_df, source_df.drop("customer_key")
    )
    expected = [(2, "updated"), (3, "retired"), (4, "inserted")]
    assert_same_rows(diff_df.select("member", "outcome"), expected)
    assert compared_members == {2, 3, 4}
