"""Single-table checks. Each returns the failing rows or values; an empty result means it passed."""

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    least,
    lit,
    nullifzero,
    struct,
    when,
)

from smeltery.functions import codes
from smeltery.functions.dates import (
    MIN_PLAUSIBLE_DATE,
    MAX_PLAUSIBLE_DATE,
    day_from_code,
)
from smeltery.functions.keys import match_key
from smeltery.functions.text import is_padded
from smeltery.layers.silver import SALES_AMOUNT_COLUMNS, SALES_DATE_COLUMNS, clean_sales
from smeltery.operators.rows import union_by_name
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SourceTables,
)

EARLIEST_BIRTHDATE = date(1924, 1, 1)

# Silver string columns that are not trimmed during cleaning.
TRIM_CHECK_COLUMNS = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_nm"],
    CATEGORIES: ["cat", "subcat", "maintenance"],
}
# Accepted values for each categorical silver column.
DOMAINS = {
    (CUSTOMERS, "cst_marital_status"): [*codes.MARITAL_STATUSES, codes.UNKNOWN],
    (PRODUCTS, "prd_line"): [*codes.PRODUCT_LINES, codes.UNKNOWN],
    (DEMOGRAPHICS, "gen"): [*codes.ERP_GENDERS, codes.UNKNOWN],
    (LOCATIONS, "cntry"): [*codes.COUNTRIES, codes.UNKNOWN],
    (CATEGORIES, "maintenance"): ["Yes", "No"],
}


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate values of `key` with their row counts."""
    key_counts_df = df.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts_df.filter(isnull(key) | (col("row_count") > 1))


def find_padded_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return rows with leading or trailing spaces in any of `columns`."""
    return df.filter(reduce(operator.or_, map(is_padded, columns)))


def find_padded_values(silver: SourceTables) -> DataFrame:
    """Return padded values in `TRIM_CHECK_COLUMNS`. Only leading spaces break key matching."""
    values_df = union_by_name(
        silver[name].unpivot([], columns, "column_name", "text_value")
        for name, columns in TRIM_CHECK_COLUMNS.items()
    )
    return (
        find_padded_rows(values_df, ["text_value"])
        .groupBy("column_name", "text_value")
        .agg(count("*").alias("row_count"))
        .withColumn("has_leading", col("text_value").startswith(" "))
    )


def find_invalid_costs(products: DataFrame) -> DataFrame:
    """Return product versions with a null or negative cost."""
    return products.filter(isnull("prd_cost") | (col("prd_cost") < 0)).select(
        "prd_id", "prd_key", "prd_cost"
    )


def find_inverted_intervals(products: DataFrame) -> DataFrame:
    """Return product versions that end before they start because the next starts the same day."""
    return products.filter(col("prd_end_dt") < col("prd_start_dt")).drop(
        "version_group"
    )


def is_out_of_range(date_code: Column) -> Column:
    """Check whether a date code is outside the plausible range, including 0 and wrong lengths."""
    return ~date_code.between(
        int(f"{MIN_PLAUSIBLE_DATE:%Y%m%d}"), int(f"{MAX_PLAUSIBLE_DATE:%Y%m%d}")
    )


def find_invalid_date_codes(raw_sales: DataFrame) -> DataFrame:
    """Return invalid order, ship and due date codes with line counts. Code 0 is shown as null."""
    date_code = col("date_code")
    error_type = when(is_out_of_range(date_code), "out_of_range").when(
        day_from_code(date_code).isNull(), "no_such_day"
    )
    return (
        raw_sales.unpivot([], list(SALES_DATE_COLUMNS), "column_name", "date_code")
        .filter(date_code.isNotNull() & error_type.isNotNull())
        .groupBy("column_name", "date_code")
        .agg(error_type.alias("problem"), count("*").alias("line_count"))
        .withColumn("date_code", nullifzero(date_code))
    )


def _has_out_of_order_dates() -> Column:
    return col("sls_order_dt") > least("sls_ship_dt", "sls_due_dt")


def _has_inconsistent_amounts() -> Column:
    amount, quantity, price = map(col, SALES_AMOUNT_COLUMNS)
    is_valid = (quantity > 0) & (price > 0) & (amount == quantity * price)
    return ~is_valid.eqNullSafe(True)


def find_out_of_order_dates(sales: DataFrame) -> DataFrame:
    """Return order lines whose ship or due date is before the order date."""
    return sales.filter(_has_out_of_order_dates())


def find_inconsistent_amounts(sales: DataFrame) -> DataFrame:
    """Count lines per null, non-positive or mismatched amount, quantity and price combination."""
    return (
        sales.filter(_has_inconsistent_amounts())
        .groupBy(*SALES_AMOUNT_COLUMNS)
        .agg(count("*").alias("line_count"))
    )


def find_suspect_lines(raw_sales: DataFrame) -> DataFrame:
    """Return raw lines with an out-of-range due date or invalid dates or amounts after cleaning."""
    cleaned_df = clean_sales(raw_sales.withColumn("_raw", struct("*")))
    has_invalid_due_date = is_out_of_range(col("_raw.sls_due_dt"))
    invalid_df = cleaned_df.filter(
        has_invalid_due_date | _has_out_of_order_dates() | _has_inconsistent_amounts()
    )
    return invalid_df.select("_raw.*")


def find_implausible_birthdates(demographics: DataFrame, load_date: date) -> DataFrame:
    """Return birth dates before `EARLIEST_BIRTHDATE` or after `load_date` with their row counts."""
    return (
        demographics.filter(~col("bdate").between(EARLIEST_BIRTHDATE, load_date))
        .groupBy("bdate")
        .agg(count("*").alias("row_count"))
    )


def value_domains(silver: SourceTables) -> DataFrame:
    """Count the values of each categorical column and flag whether they are in `DOMAINS`.

    Values that differ only in case or trailing spaces are treated as equal, as in the sources.
    """
    values_df = union_by_name(
        silver[name].select(
            lit(column).alias("column_name"),
            col(column).alias("text_value"),
            match_key(column)
            .isin([value.upper() for value in accepted_values])
            .alias("expected"),
        )
        for (name, column), accepted_values in DOMAINS.items()
    )
    value_counts_df = (
        values_df.fillna({"expected": False}).groupBy(*values_df.columns).count()
    )
    return (
        value_counts_df.groupBy("column_name", match_key("text_value"), "expected")
        .agg(F.min("text_value").alias("text_value"), F.sum("count").alias("row_count"))
        .select("column_name", "text_value", "row_count", "expected")
    )
