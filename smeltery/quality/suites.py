"""Post-load data quality checks. They record violations and never modify the data."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull

from smeltery.concurrency import run_concurrently
from smeltery.functions.keys import match_key
from smeltery.layers.silver import clean_sources
from smeltery.layers.star import Star
from smeltery.operators.joins import anti_join
from smeltery.operators.rows import create_small_df
from smeltery.quality import checks
from smeltery.quality.integrity import find_duplicate_keys
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
    SourceTables,
)
from smeltery.scratch import materialize, short_lived_tables
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Draft
from smeltery.warehouse.table import BIGINT, BOOLEAN, TEXT, Table

LAYER = "quality"
RESULT_COLUMNS = {"check_name": TEXT, "violations": BIGINT, "passed": BOOLEAN}
SILVER_RESULTS = Table(LAYER, "silver_results", RESULT_COLUMNS)
GOLD_RESULTS = Table(LAYER, "gold_results", RESULT_COLUMNS)

Queries = Mapping[str, Callable[[], DataFrame]]


def run_suite(
    load: Load, results_table: Table, assertions: Queries, profiles: Queries
) -> DataFrame:
    """Run `assertions` concurrently and publish one row per assertion to `results_table`.

    An assertion passes when its query returns no rows; any violations are saved to the table
    `quality.<name>`. `profiles` are informational queries, saved the same way for manual review.
    If a query fails, the others still run and are published before its error is raised.
    """
    warehouse = load.warehouse
    drafts = dict[str, Draft]()

    def run_query(name: str, query: Callable[[], DataFrame]) -> None:
        with load.step(LAYER, name) as step:
            df = query()
            drafts[name] = warehouse.write(Table.like(LAYER, name, df), df)
            step.row_count = drafts[name].metrics["rows"]

    def build_result_row(name: str) -> tuple[str, int | None, bool]:
        violations = drafts[name].metrics["rows"] if name in drafts else None
        return name, violations, violations == 0

    with load.step(LAYER):
        queries = {**assertions, **profiles}
        try:
            run_concurrently(
                warehouse.spark, [partial(run_query, *item) for item in queries.items()]
            )
        finally:
            summary_df = create_small_df(
                warehouse.spark, RESULT_COLUMNS, map(build_result_row, assertions)
            )
            # A resumed load treats the suite as complete only if every query finished.
            publish = load.publish if len(drafts) == len(queries) else warehouse.publish
            publish(
                *drafts.values(), warehouse.write(results_table, summary_df.coalesce(1))
            )
    return warehouse.read(results_table)


def check_silver(load: Load, bronze: SourceTables, silver: SourceTables) -> DataFrame:
    """Validate keys, whitespace, costs, dates and amounts, and profile the coded columns."""

    def find_untrimmed_rows(name: str) -> DataFrame:
        return checks.find_padded_rows(silver[name], checks.TRIM_CHECK_COLUMNS[name])

    assertions = {
        "customer_pk": lambda: checks.find_invalid_keys(silver.customers, "cst_id"),
        "customer_key_spaces": partial(find_untrimmed_rows, CUSTOMERS),
        "product_pk": lambda: checks.find_invalid_keys(bronze.products, "prd_id"),
        "product_name_spaces": partial(find_untrimmed_rows, PRODUCTS),
        "product_cost": lambda: checks.find_invalid_costs(silver.products),
        "product_interval": lambda: checks.find_inverted_intervals(silver.products),
        "due_date_code": lambda: bronze.sales.filter(
            checks.is_out_of_range(col("sls_due_dt"))
        ),
        "sales_date_order": lambda: checks.find_out_of_order_dates(silver.sales),
        "sales_amounts": lambda: checks.find_inconsistent_amounts(silver.sales),
        "birthdate_range": lambda: checks.find_implausible_birthdates(
            silver.demographics, load.load_date
        ),
        "category_spaces": partial(find_untrimmed_rows, CATEGORIES),
    }
    profiles = {"value_domains": lambda: checks.value_domains(silver)}
    return run_suite(load, SILVER_RESULTS, assertions, profiles)


def check_sources(load: Load, bronze: SourceTables) -> DataFrame:
    """Run `check_silver` on the cleaned `bronze` tables without loading them into silver.

    Sales are scanned once and prefiltered to the few lines that could fail a check. Tables whose
    cleaning requires a shuffle are materialized once and reused across checks.
    """
    filtered_bronze = SourceTables(
        lambda name: (
            materialize(checks.find_suspect_lines(bronze.sales))
            if name == SALES
            else bronze[name]
        )
    )
    cleaned = clean_sources(filtered_bronze, load.load_date)
    silver = SourceTables(
        lambda name: (
            materialize(cleaned[name])
            if name in (CUSTOMERS, PRODUCTS)
            else cleaned[name]
        )
    )
    with short_lived_tables():
        return check_silver(load, filtered_bronze, silver)


def check_gold(load: Load, star: Star) -> DataFrame:
    """Check the star schema for duplicate keys, join fan-out and referential integrity."""
    fact_df = star.sales(*FACT_SALES.columns)

    def find_orphan_keys(key: str, dim_df: DataFrame) -> DataFrame:
        fact_keys_df = (
            fact_df.filter(isnotnull(key))
            .groupBy(key)
            .agg(count("*").alias("line_count"))
        )
        return anti_join(fact_keys_df, dim_df.select(key))

    assertions = {
        "customer_key_unique": lambda: checks.find_invalid_keys(
            star.customers, "customer_key"
        ),
        "product_key_unique": lambda: checks.find_invalid_keys(
            star.products, "product_key"
        ),
        "customer_fanout": lambda: find_duplicate_keys(
            star.customers, col("customer_id")
        ),
        "product_fanout": lambda: find_duplicate_keys(
            star.products, match_key("product_number")
        ),
        "product_has_category": lambda: star.products.filter(isnull("category")),
        "sale_has_customer": lambda: fact_df.filter(isnull("customer_key")),
        "sale_has_product": lambda: fact_df.filter(isnull("product_key")),
        "customer_key_exists": partial(
            find_orphan_keys, "customer_key", star.customers
        ),
        "product_key_exists": partial(find_orphan_keys, "product_key", star.products),
    }
    return run_suite(load, GOLD_RESULTS, assertions, {})
