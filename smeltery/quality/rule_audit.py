"""Audits of how cleaning rules and star schema joins affect customer and product data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from smeltery.functions import codes
from smeltery.functions.keys import match_key
from smeltery.layers.gold import get_current_products
from smeltery.layers.silver import add_version_end_dates, get_field_rules
from smeltery.operators.rows import union_by_name
from smeltery.quality.integrity import get_dimension_members
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SourceTables

DECODED_COLUMNS = {
    (CUSTOMERS, "cst_marital_status"): codes.marital_status,
    (CUSTOMERS, "cst_gndr"): codes.crm_gender,
    (PRODUCTS, "prd_line"): codes.product_line,
    (DEMOGRAPHICS, "gen"): codes.erp_gender,
    (LOCATIONS, "cntry"): codes.country,
}


def audit_code_mappings(bronze: SourceTables) -> DataFrame:
    """Return each raw value in `DECODED_COLUMNS` with its mapped label and row count.

    A frequent value that maps to Unknown indicates a code missing from the mapping rules.
    """
    return union_by_name(
        bronze[name]
        .groupBy(lit(column).alias("column_name"), col(column).alias("raw_value"))
        .agg(decode(column).alias("label"), count("*").alias("row_count"))
        for (name, column), decode in DECODED_COLUMNS.items()
    )


def audit_rule_effects(bronze: SourceTables, load_date: date) -> DataFrame:
    """Count the values changed, filled or set to null in each cleaned master data column.

    For `cst_id`, `dropped` counts records with a null ID or superseded by a later record.
    """
    tables = bronze.with_table(
        PRODUCTS, add_version_end_dates(bronze.products, "closed_on")
    )
    rules_by_table = get_field_rules(load_date)
    rules_by_table[PRODUCTS]["prd_end_dt"] = col("closed_on")
    rules_by_table[CUSTOMERS]["cst_id"] = col("cst_id")
    dropped_count = count("*") - count_distinct("cst_id")
    reports = []
    for name, rules in rules_by_table.items():
        column_metrics = [
            struct(
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(column) != cleaned).alias("changed"),
                count_if(isnull(column) & cleaned.isNotNull()).alias("filled"),
                count_if(isnotnull(column) & cleaned.isNull()).alias("blanked"),
                (dropped_count if column == "cst_id" else lit(0).cast("bigint")).alias(
                    "dropped"
                ),
            )
            for column, cleaned in rules.items()
            if column in bronze[name].columns
        ]
        metrics_df = tables[name].agg(array(*column_metrics).alias("effects"))
        reports.append(
            metrics_df.select(lit(name).alias("table_name"), inline("effects"))
        )
    return union_by_name(reports)


def audit_join_coverage(silver: SourceTables) -> DataFrame:
    """Count silver rows by match outcome for each of the five star schema joins.

    Outcomes are `missing` (null key), `unmatched`, `ambiguous` (multiple matches), `exact` and
    `loose` (one match, but only when case and trailing spaces are ignored). Sales are matched
    against the dimensions, where a customer or product appears once per matching ERP record.
    """
    products = get_current_products(silver.products)
    dim_customers, dim_products = get_dimension_members(silver)
    join_specs = {
        "customer_demographics": (
            silver.customers,
            "cst_key",
            silver.demographics,
            "cid",
        ),
        "customer_location": (silver.customers, "cst_key", silver.locations, "cid"),
        "product_category": (products, "cat_id", silver.categories, "id"),
        "sales_customer": (silver.sales, "sls_cust_id", dim_customers, "cst_id"),
        "sales_product": (silver.sales, "sls_prd_key", dim_products, "prd_key"),
    }
    keys_df = union_by_name(
        df.select(
            lit(name).alias("link"),
            col(key).cast("string").alias("key"),
            (col("copies") if "copies" in df.columns else lit(target_count)).alias(
                "targets"
            ),
        )
        for name, spec in join_specs.items()
        for (df, key), target_count in ((spec[:2], 0), (spec[2:], 1))
    )
    exact_counts_df = keys_df.groupBy("link", "key").agg(
        count_if(col("targets") == 0).alias("rows"), F.sum("targets").alias("targets")
    )
    normalized_counts_df = exact_counts_df.groupBy(
        "link", match_key("key").alias("key")
    ).agg(
        F.sum("targets").alias("targets"),
        F.sum(when(col("targets") > 0, col("rows"))).alias("exact"),
        F.sum(when(col("targets") == 0, col("rows"))).alias("loose"),
    )
    outcome = (
        when(isnull("key"), "missing")
        .when(col("targets") == 0, "unmatched")
        .when(col("targets") > 1, "ambiguous")
        .otherwise(col("spelling"))
    )
    return (
        normalized_counts_df.unpivot(
            ["link", "key", "targets"], ["exact", "loose"], "spelling", "rows"
        )
        .filter(col("rows") > 0)
        .groupBy("link", outcome.alias("outcome"))
        .agg(F.sum("rows").alias("row_count"))
    )
