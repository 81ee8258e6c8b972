"""Explicit schemas for the source, bronze, silver and gold tables. No schema is ever inferred."""

import functools
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from smeltery.warehouse.table import (
    BIGINT,
    DATE,
    TIMESTAMP,
    INT,
    TIMESTAMP_NTZ,
    TEXT,
    Table,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# Columns of the six extracts, in the order the CRM and ERP export them.
SOURCE_COLUMNS = {
    CUSTOMERS: {
        "cst_id": BIGINT,
        "cst_key": TEXT,
        "cst_firstname": TEXT,
        "cst_lastname": TEXT,
        "cst_marital_status": TEXT,
        "cst_gndr": TEXT,
        "cst_create_date": DATE,
    },
    PRODUCTS: {
        "prd_id": BIGINT,
        "prd_key": TEXT,
        "prd_nm": TEXT,
        "prd_cost": INT,
        "prd_line": TEXT,
        "prd_start_dt": TIMESTAMP_NTZ,
        "prd_end_dt": TIMESTAMP_NTZ,
    },
    SALES: {
        "sls_ord_num": TEXT,
        "sls_prd_key": TEXT,
        "sls_cust_id": BIGINT,
        "sls_order_dt": INT,
        "sls_ship_dt": INT,
        "sls_due_dt": INT,
        "sls_sales": INT,
        "sls_quantity": INT,
        "sls_price": INT,
    },
    DEMOGRAPHICS: {"cid": TEXT, "bdate": DATE, "gen": TEXT},
    LOCATIONS: {"cid": TEXT, "cntry": TEXT},
    CATEGORIES: {"id": TEXT, "cat": TEXT, "subcat": TEXT, "maintenance": TEXT},
}

BRONZE = {
    name: Table(
        "bronze", name, columns, tracking={"file_name": TEXT, "extract_date": DATE}
    )
    for name, columns in SOURCE_COLUMNS.items()
}

REJECTED_LINES = Table(
    "quarantine",
    "extract_lines",
    {
        "file_name": TEXT,
        "line_no": BIGINT,
        "source_name": TEXT,
        "reason": TEXT,
        "line_text": TEXT,
    },
)

# Quarantine tables for rows with a null merge key.
NULL_KEY_ROWS = {
    name: Table(
        "quarantine", name, SOURCE_COLUMNS[name], tracking={"extract_date": DATE}
    )
    for name in (CUSTOMERS, PRODUCTS, SALES)
}


def _silver(name: str, columns: dict | None = None, **tracking) -> Table:
    return Table(
        "silver",
        name,
        columns or SOURCE_COLUMNS[name],
        tracking={**tracking, "dwh_create_date": TIMESTAMP},
        defaults={"dwh_create_date": "current_timestamp()"},
    )


# `extract_date` and `outcome` track which daily extract wrote a row; a full load leaves them null.
SILVER = {
    CUSTOMERS: _silver(CUSTOMERS, extract_date=DATE, outcome=TEXT),
    PRODUCTS: _silver(
        PRODUCTS,
        {
            "prd_id": BIGINT,
            "cat_id": TEXT,
            **SOURCE_COLUMNS[PRODUCTS],
            "prd_start_dt": DATE,
            "prd_end_dt": DATE,
        },
        version_group=TEXT,
        extract_date=DATE,
    ),
    SALES: _silver(
        SALES,
        {
            **SOURCE_COLUMNS[SALES],
            "sls_order_dt": DATE,
            "sls_ship_dt": DATE,
            "sls_due_dt": DATE,
            "sls_sales": BIGINT,
            "sls_price": BIGINT,
        },
        extract_date=DATE,
    ),
    DEMOGRAPHICS: _silver(DEMOGRAPHICS),
    LOCATIONS: _silver(LOCATIONS),
    CATEGORIES: _silver(CATEGORIES),
}

DIM_CUSTOMER = Table(
    "gold",
    "dim_customer",
    {
        "customer_key": BIGINT,
        "customer_id": BIGINT,
        "customer_number": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "country": TEXT,
        "marital_status": TEXT,
        "gender": TEXT,
        "birthdate": DATE,
        "create_date": DATE,
    },
)

DIM_PRODUCT = Table(
    "gold",
    "dim_product",
    {
        "product_key": BIGINT,
        "product_id": BIGINT,
        "product_number": TEXT,
        "product_name": TEXT,
        "category_id": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "maintenance": TEXT,
        "product_cost": INT,
        "product_line": TEXT,
        "start_date": DATE,
    },
)

DIM_DATE = Table(
    "gold",
    "dim_date",
    {
        "date_key": INT,
        "calendar_date": DATE,
        "calendar_year": INT,
        "calendar_quarter": INT,
        "calendar_month": INT,
        "day_of_month": INT,
        "iso_weekday": INT,
    },
)

FACT_SALES = Table(
    "gold",
    "fact_sales",
    {
        "order_number": TEXT,
        "product_key": BIGINT,
        "customer_key": BIGINT,
        "order_date": DATE,
        "ship_date": DATE,
        "due_date": DATE,
        "sales_amount": BIGINT,
        "quantity": INT,
        "price": BIGINT,
    },
)

STAR = (DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES)

# Per dimension, RETIRED_ROWS keeps rows no longer produced from silver, for facts that still
# reference their keys, and CHANGES records each changed key's outcome. A full load truncates both.
RETIRED_ROWS = {
    table.name: Table("gold", f"{table.name}_retired", table.columns)
    for table in (DIM_CUSTOMER, DIM_PRODUCT)
}
CHANGES = {
    table.name: Table("gold", f"{table.name}_changes", {key: BIGINT, "outcome": TEXT})
    for table, key in ((DIM_CUSTOMER, "customer_key"), (DIM_PRODUCT, "product_key"))
}


class SourceTables:
    """Lazy, thread-safe access to the six source tables of one layer.

    Each table is opened on first access, and only once even under concurrent access.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = functools.cache(open_table)
        self._locks = {name: threading.Lock() for name in SOURCE_COLUMNS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._open_table(name)

    def with_table(self, name: str, df: DataFrame) -> "SourceTables":
        """Return a copy with the table `name` replaced by `df`."""
        return SourceTables(
            lambda table_name: df if table_name == name else self[table_name]
        )

    customers = property(lambda self: self[CUSTOMERS])
    products = property(lambda self: self[PRODUCTS])
    sales = property(lambda self: self[SALES])
    demographics = property(lambda self: self[DEMOGRAPHICS])
    locations = property(lambda self: self[LOCATIONS])
    categories = property(lambda self: self[CATEGORIES])
