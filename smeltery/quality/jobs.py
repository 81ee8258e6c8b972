"""Data quality jobs that run on a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.layers.bronze import summarize_invalid_fields, find_line_table_rejects
from smeltery.layers.silver import (
    SALES_AMOUNT_COLUMNS,
    impossible_date_lines,
    build_silver_from_snapshot,
)
from smeltery.layers.star import DerivedStar
from smeltery.operators.rows import union_by_name
from smeltery.plans.gold_load import load_star
from smeltery.quality import checks, integrity, rule_audit, sales_audit
from smeltery.quality.suites import check_gold, check_sources
from smeltery.sources.snapshot import (
    DEFAULT_LOAD_DATE,
    EXTRACT_LINES,
    read_sources,
    read_table,
)
from smeltery.warehouse.journal import Load
from smeltery.warehouse.store import Warehouse


def dq_silver_suite(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Run the eleven silver assertions, store the failing rows and report the results."""
    return check_sources(
        Load(Warehouse.at(spark, root), load_date), read_sources(spark, folder)
    )


def dq_gold_suite(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Publish the star schema, run the nine assertions on its keys and report the results."""
    load = Load(Warehouse.at(spark, root), load_date)
    return check_gold(
        load, load_star(load, build_silver_from_snapshot(spark, folder, load_date))
    )


def dq_customer_pk(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate customer IDs before (bronze) and after (silver) cleaning."""
    layers = {
        "bronze": read_sources(spark, folder),
        "silver": build_silver_from_snapshot(spark, folder),
    }
    return union_by_name(
        checks.find_invalid_keys(tables.customers, "cst_id").select(
            lit(layer).alias("layer"), "*"
        )
        for layer, tables in layers.items()
    )


def dq_product_pk(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate version IDs in the raw products."""
    return checks.find_invalid_keys(read_sources(spark, folder).products, "prd_id")


def dq_unwanted_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver customer keys, product names and category fields with untrimmed spaces."""
    return checks.find_padded_values(build_silver_from_snapshot(spark, folder))


def dq_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions with a negative or null cost after cleaning."""
    return checks.find_invalid_costs(build_silver_from_snapshot(spark, folder).products)


def dq_product_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions whose derived end date is before their start date."""
    return checks.find_inverted_intervals(
        build_silver_from_snapshot(spark, folder).products
    )


def dq_sales_date_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order, ship and due date codes that are out of range or not valid calendar dates."""
    return checks.find_invalid_date_codes(read_sources(spark, folder).sales)


def dq_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose ship or due date is before the order date."""
    return checks.find_out_of_order_dates(
        build_silver_from_snapshot(spark, folder).sales
    )


def dq_sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return sorted amount, quantity and price combinations still inconsistent after cleaning."""
    return checks.find_inconsistent_amounts(
        build_silver_from_snapshot(spark, folder).sales
    ).orderBy(*SALES_AMOUNT_COLUMNS)


def dq_birthdate_range(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Find implausible birth dates that remain in silver."""
    demographics = build_silver_from_snapshot(spark, folder, load_date).demographics
    return checks.find_implausible_birthdates(demographics, load_date)


def dq_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted values of the five categorical silver columns, flagging unexpected ones."""
    return checks.value_domains(build_silver_from_snapshot(spark, folder)).orderBy(
        "column_name", "text_value"
    )


def dq_dimension_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business keys in the dimensions and the sales they would fan out."""
    return integrity.find_dimension_fanout(build_silver_from_snapshot(spark, folder))


def dq_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines with no matching customer or product, including their source keys."""
    return integrity.find_orphan_lines(build_silver_from_snapshot(spark, folder))


def dq_category_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find category IDs that are referenced by products but missing from the ERP."""
    return integrity.find_orphan_categories(build_silver_from_snapshot(spark, folder))


def dq_cross_system_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer keys that do not map one-to-one between the CRM and both ERP tables."""
    return integrity.find_misaligned_customer_keys(
        build_silver_from_snapshot(spark, folder)
    )


def dq_customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose sources disagree on gender, birth date or country."""
    return integrity.find_customer_conflicts(build_silver_from_snapshot(spark, folder))


def dq_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly order line counts and revenue across bronze, silver and gold."""
    silver = build_silver_from_snapshot(spark, folder)
    fact = DerivedStar(silver).sales("order_date", "sales_amount")
    return integrity.reconcile_layers(
        read_sources(spark, folder).sales, silver.sales, fact
    )


def dq_sales_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many order lines each cleaning rule changed and the net change in value."""
    return sales_audit.audit_repairs(read_sources(spark, folder).sales)


def dq_order_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with duplicate lines, or with more than one customer or order date."""
    return sales_audit.find_inconsistent_orders(
        build_silver_from_snapshot(spark, folder).sales
    )


def dq_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines priced far from their product's yearly median price."""
    return sales_audit.find_price_outliers(
        build_silver_from_snapshot(spark, folder).sales
    )


def dq_impossible_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order lines with a date code such as 20230229, which would fail a strict load."""
    return impossible_date_lines(read_sources(spark, folder).sales)


def dq_code_translations(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw marital status, gender, product line and country with its mapped label."""
    return rule_audit.audit_code_mappings(read_sources(spark, folder))


def dq_rule_effects(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Count the customer and product values each cleaning rule changes, fills or sets to null."""
    return rule_audit.audit_rule_effects(read_sources(spark, folder), load_date)


def dq_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with an exact, loose, ambiguous or no match for each star schema join."""
    return rule_audit.audit_join_coverage(build_silver_from_snapshot(spark, folder))


def dq_rejected_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the columns whose invalid values cause rejected lines, for upstream follow-up."""
    return summarize_invalid_fields(
        find_line_table_rejects(read_table(spark, folder, EXTRACT_LINES))
    )
