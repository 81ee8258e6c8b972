"""Gold layer: a star schema of customers, products and sales, joining CRM and ERP data."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    greatest,
    isnull,
    least,
    month,
    quarter,
    sequence,
    weekday,
    when,
    year,
)

from smeltery.functions.codes import agreed_gender
from smeltery.functions.dates import (
    MIN_PLAUSIBLE_DATE,
    MAX_PLAUSIBLE_DATE,
    date_to_yyyymmdd,
)
from smeltery.functions.keys import match_key
from smeltery.layers.silver import SALES_DATE_COLUMNS
from smeltery.operators.joins import left_join_all, salted_lookups
from smeltery.operators.ordering import number_rows
from smeltery.schemas import FACT_SALES, SourceTables

# Mappings from source column names to their business names in the star schema.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "product_cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "ship_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}
# Sort orders used to assign surrogate keys to dimension rows.
CUSTOMER_SORT_COLUMNS = ["customer_id", "country", "birthdate", "gender"]
PRODUCT_SORT_COLUMNS = [
    "start_date",
    *(name for name in PRODUCT_COLUMN_MAP.values() if name != "start_date"),
]


def _add_join_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_match", match_key(key))


def _select_and_rename(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    return df.select(*column_map).withColumnsRenamed(column_map)


def customer_profiles(silver: SourceTables) -> DataFrame:
    """Enrich CRM customers with ERP attributes, giving the dimension without surrogate keys.

    A customer duplicated in the ERP gets one row per match; the quality checks report these.
    """
    erp_dfs = [
        _add_join_key(erp_df, "cid").drop("cid")
        for erp_df in (silver.demographics, silver.locations)
    ]
    profiles_df = left_join_all(
        _add_join_key(silver.customers, "cst_key"), erp_dfs, "_match"
    )
    profiles_df = profiles_df.withColumn("cst_gndr", agreed_gender("cst_gndr", "gen"))
    return _select_and_rename(profiles_df, CUSTOMER_COLUMN_MAP)


def build_customer_dimension(silver: SourceTables) -> DataFrame:
    """Build the customer dimension, with deterministic surrogate keys ordered by customer ID."""
    return number_rows(customer_profiles(silver), "customer_key", CUSTOMER_SORT_COLUMNS)


def get_current_products(products_df: DataFrame) -> DataFrame:
    """Return the current silver product versions, i.e. those without an end date."""
    return products_df.filter(isnull("prd_end_dt"))


def product_profiles(silver: SourceTables) -> DataFrame:
    """Enrich current products with ERP categories, giving the dimension without surrogate keys."""
    current_df = _add_join_key(get_current_products(silver.products), "cat_id")
    enriched_df = left_join_all(
        current_df, [_add_join_key(silver.categories, "id")], "_match"
    )
    return _select_and_rename(enriched_df, PRODUCT_COLUMN_MAP)


def product_dimension(silver: SourceTables) -> DataFrame:
    """Build the product dimension, with deterministic surrogate keys ordered by start date."""
    return number_rows(product_profiles(silver), "product_key", PRODUCT_SORT_COLUMNS)


def build_sales_fact(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    columns: Collection[str] = tuple(FACT_SALES.columns),
) -> DataFrame:
    """Build the sales fact by looking up each order line's customer and current product keys.

    Unmatched lines are kept with nulls. `columns` may also include dimension attributes.
    """
    lines_df = _add_join_key(sales_df, "sls_prd_key").withColumnsRenamed(
        SALES_COLUMN_MAP
    )
    dimensions = {
        "_match": _add_join_key(products_df, "product_number"),
        "sls_cust_id": customers_df.withColumn("sls_cust_id", col("customer_id")),
    }
    lookups = {
        key: dim_df.select(key, *(name for name in dim_df.columns if name in columns))
        for key, dim_df in dimensions.items()
    }
    return salted_lookups(lines_df, lookups).select(*columns)


def build_date_dimension(sales_df: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest plausible order, ship or due date."""
    plausible_dates = [
        when(col(name).between(MIN_PLAUSIBLE_DATE, MAX_PLAUSIBLE_DATE), col(name))
        for name in SALES_DATE_COLUMNS
    ]
    date_range_df = sales_df.agg(
        F.min(least(*plausible_dates)).alias("first"),
        F.max(greatest(*plausible_dates)).alias("last"),
    )
    date_column = "calendar_date"
    return date_range_df.select(
        explode(sequence("first", "last")).alias(date_column)
    ).select(
        date_to_yyyymmdd(date_column).alias("date_key"),
        date_column,
        year(date_column).alias("calendar_year"),
        quarter(date_column).alias("calendar_quarter"),
        month(date_column).alias("calendar_month"),
        dayofmonth(date_column).alias("day_of_month"),
        (weekday(date_column) + 1).alias("iso_weekday"),
    )
