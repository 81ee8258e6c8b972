"""Silver layer: clean each source table independently. Columns without a rule pass through."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, trim, when, zeroifnull

from smeltery.functions import amounts, codes, dates, keys
from smeltery.operators.versions import close_intervals, latest_per_key
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SOURCE_COLUMNS,
    SourceTables,
)
from smeltery.sources.snapshot import DEFAULT_LOAD_DATE, read_sources

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")
# Customer attribute columns. Ties between same-day records are broken by the greatest raw values.
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


def _get_customer_rules() -> dict[str, Column]:
    return {
        "cst_firstname": trim("cst_firstname"),
        "cst_lastname": trim("cst_lastname"),
        "cst_marital_status": codes.marital_status("cst_marital_status"),
        "cst_gndr": codes.crm_gender("cst_gndr"),
    }


def _get_product_rules() -> dict[str, Column]:
    return {
        "cat_id": keys.category_id("prd_key"),
        "prd_key": keys.product_number("prd_key"),
        "prd_cost": zeroifnull("prd_cost"),
        "prd_line": codes.product_line("prd_line"),
        "prd_start_dt": col("prd_start_dt").cast("date"),
    }


def _get_demographic_rules(load_date: date) -> dict[str, Column]:
    return {
        "cid": keys.without_erp_prefix(col("cid")),
        "bdate": dates.null_if_after(col("bdate"), load_date),
        "gen": codes.erp_gender("gen"),
    }


def _get_location_rules() -> dict[str, Column]:
    return {"cid": keys.without_hyphens("cid"), "cntry": codes.country("cntry")}


def get_field_rules(load_date: date) -> dict[str, dict[str, Column]]:
    """Return the row-level cleaning expressions for each master data table, keyed by column."""
    return {
        CUSTOMERS: _get_customer_rules(),
        PRODUCTS: _get_product_rules(),
        DEMOGRAPHICS: _get_demographic_rules(load_date),
        LOCATIONS: _get_location_rules(),
    }


def clean_customer_fields(records: DataFrame) -> DataFrame:
    """Trim customer names and map marital status and gender codes to labels."""
    return records.withColumns(_get_customer_rules())


def clean_customers(records: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest record per customer ID, cleaned, with `aggregates` over all its records."""
    latest_df = latest_per_key(
        records.filter(isnotnull("cst_id")),
        ["cst_id"],
        ["cst_create_date", *CUSTOMER_ATTRIBUTES],
        **aggregates,
    )
    return clean_customer_fields(latest_df)


def add_version_end_dates(versions: DataFrame, end_column: str) -> DataFrame:
    """Add `version_group` and `end_column` (the day before the next version) to raw products."""
    return close_intervals(
        versions.withColumn("version_group", keys.version_group("prd_key")),
        key="version_group",
        start="prd_start_dt",
        ties=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"],
        end=end_column,
    )


def clean_products(versions: DataFrame) -> DataFrame:
    """Clean each product version, splitting its key and deriving its end date from the next one.

    The CRM's end dates are unusable, so they are replaced. The current version has no end date.
    The added `version_group` lets a later merge find the versions whose validity it changes.
    """
    end_dated_df = add_version_end_dates(versions, "prd_end_dt")
    cleaned_df = end_dated_df.withColumns(_get_product_rules())
    return cleaned_df.select("prd_id", "cat_id", *end_dated_df.drop("prd_id").columns)


def get_sales_rules() -> dict[str, Column]:
    """Return the cleaning expressions for order lines, keyed by column.

    Every rule reads only raw values, so no rule depends on another's output.
    """
    raw_amounts = [col(name) for name in SALES_AMOUNT_COLUMNS]
    return {
        **{name: dates.day_from_code(col(name)) for name in SALES_DATE_COLUMNS},
        "sls_sales": amounts.repair_amount(*raw_amounts),
        "sls_price": amounts.repair_price(*raw_amounts),
    }


def clean_sales(lines: DataFrame) -> DataFrame:
    """Parse the date codes of each order line and repair its amount and price from each other."""
    return lines.withColumns(get_sales_rules())


def clean_sales_with_raw_line(lines: DataFrame, raw_column: str) -> DataFrame:
    """Apply `clean_sales`, keeping a raw struct in `raw_column` for the `impossible_date_lines`."""
    cleaned_df = clean_sales(
        lines.withColumn(raw_column, struct(*SOURCE_COLUMNS[SALES]))
    )
    raw_line = col(raw_column)
    bad_order_date, bad_ship_date, bad_due_date = (
        dates.is_impossible_code(raw_line[name], col(name))
        for name in SALES_DATE_COLUMNS
    )
    return cleaned_df.withColumn(
        raw_column, when(bad_order_date | bad_ship_date | bad_due_date, raw_line)
    )


def impossible_date_lines(lines: DataFrame) -> DataFrame:
    """Return raw order lines with a date code that is well-formed but not a valid calendar date."""
    bad_order_date, bad_ship_date, bad_due_date = (
        dates.is_impossible_code(col(name)) for name in SALES_DATE_COLUMNS
    )
    return lines.filter(bad_order_date | bad_ship_date | bad_due_date)


def clean_demographics(df: DataFrame, load_date: date) -> DataFrame:
    """Normalize ERP keys to the CRM format, map genders and null birthdates after `load_date`."""
    return df.withColumns(_get_demographic_rules(load_date))


def clean_locations(places: DataFrame) -> DataFrame:
    """Normalize ERP keys to the CRM format and standardize country names."""
    return places.withColumns(_get_location_rules())


def clean_sources(bronze: SourceTables, load_date: date) -> SourceTables:
    """Build the silver layer from `bronze`. Categories need no cleaning and pass through."""
    cleaners = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        DEMOGRAPHICS: lambda df: clean_demographics(df, load_date),
        LOCATIONS: clean_locations,
        CATEGORIES: lambda df: df,
    }
    return SourceTables(lambda name: cleaners[name](bronze[name]))


def build_silver_from_snapshot(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> SourceTables:
    """Build the silver layer directly from a snapshot, without persisting it."""
    return clean_sources(read_sources(spark, folder), load_date)
