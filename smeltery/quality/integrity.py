"""Cross-table integrity checks: orphan keys, join fan-out and conflicting attributes."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nvl,
    size,
    sort_array,
    when,
)

from smeltery.concurrency import run_concurrently
from smeltery.functions.amounts import total
from smeltery.functions.codes import null_if_unknown
from smeltery.functions.dates import day_from_code, truncate_to_month
from smeltery.functions.keys import match_key
from smeltery.layers.gold import get_current_products
from smeltery.operators.joins import anti_join, lookup, salted_lookups
from smeltery.operators.rows import union_by_name
from smeltery.schemas import SourceTables
from smeltery.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, key: Column, weight_col: str | None = None
) -> DataFrame:
    """Return duplicate non-null `business_key` values, weighting rows by `weight_col` if given."""
    return (
        df.groupBy(key.alias("business_key"))
        .agg((F.sum(weight_col) if weight_col else count("*")).alias("dimension_rows"))
        .filter(isnotnull("business_key") & (col("dimension_rows") > 1))
    )


def _with_join_multiplicity(
    df: DataFrame, key: str, *lookup_dfs: DataFrame
) -> DataFrame:
    """Add `copies`, the number of rows each row would produce if left joined to `lookup_dfs`."""
    df = df.withColumns({"_match": match_key(key), "copies": lit(1)})
    for lookup_df in lookup_dfs:
        key_counts_df = lookup_df.groupBy(
            match_key(lookup_df.columns[0]).alias("_match")
        ).count()
        df = lookup(df, key_counts_df.filter(col("count") > 1), "_match")
        df = df.withColumn("copies", col("copies") * nvl("count", lit(1))).drop("count")
    return df


def get_dimension_members(silver: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Return silver customers and current products with their dimension row count in `copies`."""
    erp_key_dfs = silver.demographics.select("cid"), silver.locations.select("cid")
    return (
        _with_join_multiplicity(silver.customers, "cst_key", *erp_key_dfs),
        _with_join_multiplicity(
            get_current_products(silver.products),
            "cat_id",
            silver.categories.select("id"),
        ),
    )


def find_dimension_fanout(silver: SourceTables) -> DataFrame:
    """Return business keys that will be duplicated in a dimension, with the affected sales.

    Duplicates are counted, not materialized, so this also detects a dimension too large to build.
    """
    customers, products = get_dimension_members(silver)
    dimensions = {
        "customer": (customers, col("cst_id"), col("sls_cust_id")),
        "product": (products, match_key("prd_key"), match_key("sls_prd_key")),
    }
    reports = []
    for dimension, (members_df, key, sales_key) in dimensions.items():
        duplicates_df = find_duplicate_keys(members_df, key, "copies")
        sales_totals_df = silver.sales.groupBy(sales_key.alias("business_key")).agg(
            count("*").alias("line_count"), F.sum("sls_sales").alias("revenue")
        )
        reports.append(
            duplicates_df.join(sales_totals_df, "business_key", "left").select(
                lit(dimension).alias("dimension"),
                col("business_key").cast("string"),
                "dimension_rows",
                "line_count",
                "revenue",
            )
        )
    return union_by_name(reports).fillna(0, ["line_count", "revenue"])


def find_orphan_lines(silver: SourceTables) -> DataFrame:
    """Return order lines with no matching customer or product, flagging which is missing.

    Lines are joined to the unmatched keys, which are usually few enough to broadcast even when the
    dimensions are too large.
    """
    sales_df = silver.sales.withColumn("_product", match_key("sls_prd_key"))
    products = get_current_products(silver.products)
    dimension_keys = {
        "no_customer": silver.customers.select(col("cst_id").alias("sls_cust_id")),
        "no_product": products.select(match_key("prd_key").alias("_product")),
    }
    anti_joins = [
        anti_join(sales_df.select(*keys.columns).distinct(), keys)
        for keys in dimension_keys.values()
    ]
    unmatched_dfs = run_concurrently(
        sales_df.sparkSession, [partial(materialize, df) for df in anti_joins]
    )
    flag_lookups = {
        keys.columns[0]: keys.withColumn(flag, lit(True))
        for flag, keys in zip(dimension_keys, unmatched_dfs)
    }
    flagged_df = salted_lookups(sales_df, flag_lookups)
    for flag, key in zip(dimension_keys, flag_lookups):
        flagged_df = flagged_df.withColumn(flag, isnull(key) | isnotnull(flag))
    return flagged_df.filter(col("no_customer") | col("no_product")).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
        *dimension_keys,
    )


def find_orphan_categories(silver: SourceTables) -> DataFrame:
    """Return product category IDs missing from the ERP, with their product version counts."""
    referenced_df = silver.products.groupBy(
        match_key("cat_id").alias("category_id")
    ).agg(
        count("*").alias("version_count"),
        count_if(isnull("prd_end_dt")).alias("current_count"),
    )
    return anti_join(
        referenced_df, silver.categories.select(match_key("id").alias("category_id"))
    )


def find_misaligned_customer_keys(silver: SourceTables) -> DataFrame:
    """Return customer keys that do not appear exactly once in the CRM and in each ERP table."""
    systems = {
        "crm_rows": (silver.customers, "cst_key"),
        "demographic_rows": (silver.demographics, "cid"),
        "location_rows": (silver.locations, "cid"),
    }
    keys_df = union_by_name(
        df.select(match_key(key).alias("customer_number"), lit(system).alias("system"))
        for system, (df, key) in systems.items()
    )
    return (
        keys_df.filter(isnotnull("customer_number"))
        .groupBy("customer_number")
        .agg(*(count_if(col("system") == system).alias(system) for system in systems))
        .filter((least(*systems) != 1) | (greatest(*systems) != 1))
    )


def find_customer_conflicts(silver: SourceTables) -> DataFrame:
    """Return customers with conflicting genders, birth dates or countries in their sources.

    ERP attributes are aggregated to one row per key before the join to customers, so duplicate
    ERP records do not cause fan-out.
    """
    join_key = match_key("cid").alias("_number")
    erp_df = union_by_name(
        [
            silver.demographics.select(
                join_key, null_if_unknown("gen").alias("gender"), "bdate"
            ),
            silver.locations.select(
                join_key, null_if_unknown("cntry").alias("country")
            ),
        ]
    )
    erp_by_key_df = erp_df.groupBy("_number").agg(
        collect_set("gender").alias("gender"),
        collect_set(col("bdate").cast("string")).alias("birthdate"),
        collect_set("country").alias("country"),
    )
    customers = silver.customers.select(
        col("cst_id").alias("customer_id"),
        match_key("cst_key").alias("_number"),
        "cst_gndr",
    )
    all_genders = array_compact(
        array_union("gender", array(null_if_unknown("cst_gndr")))
    )
    return (
        lookup(customers, erp_by_key_df, "_number", "inner")
        .withColumn("gender", all_genders)
        .unpivot(
            "customer_id", ["gender", "birthdate", "country"], "attribute", "candidates"
        )
        .filter(size("candidates") > 1)
        .withColumn("candidates", sort_array("candidates"))
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return monthly order line counts and revenue, computed independently for each layer."""
    layers = {
        "bronze": (bronze, day_from_code(col("sls_order_dt")), "sls_sales"),
        "silver": (silver, "sls_order_dt", "sls_sales"),
        "gold": (fact, "order_date", "sales_amount"),
    }
    monthly_df = union_by_name(
        df.groupBy(truncate_to_month(date_col).alias("order_month")).agg(
            lit(layer).alias("layer"),
            count("*").alias("lines"),
            F.sum(amount_col).alias("revenue"),
        )
        for layer, (df, date_col, amount_col) in layers.items()
    )
    return monthly_df.groupBy("order_month").agg(
        *(
            total(when(col("layer") == layer, col(measure))).alias(f"{layer}_{measure}")
            for measure in ("lines", "revenue")
            for layer in layers
        )
    )
