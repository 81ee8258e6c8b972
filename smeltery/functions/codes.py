"""Column expressions that map source system codes to standardized labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    rtrim,
    trim,
    try_element_at,
    upper,
)

from smeltery.functions.text import remove_invisible_chars

UNKNOWN = "Unknown"

# Mappings from each warehouse label to its uppercase source codes.
MARITAL_STATUSES = {"Single": ["S"], "Married": ["M"]}
CRM_GENDERS = {"Female": ["F"], "Male": ["M"]}
ERP_GENDERS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
PRODUCT_LINES = {
    "Mountain": ["M"],
    "Road": ["R"],
    "Other Sales": ["S"],
    "Touring": ["T"],
}
COUNTRIES = {
    "Germany": ["DE", "GERMANY"],
    "United States": ["US", "USA", "UNITED STATES"],
    "United Kingdom": ["UK", "GB", "UNITED KINGDOM"],
    "France": ["FR", "FRA", "FRANCE"],
    "Canada": ["CANADA"],
    "Australia": ["AUSTRALIA"],
}


def map_code_to_label(code: Column, labels: Mapping[str, Sequence[str]]) -> Column:
    """Look up the label for `code`, ignoring case. Unmapped codes return null."""
    entries = [
        item
        for label, codes in labels.items()
        for key in codes
        for item in (key, label)
    ]
    return try_element_at(create_map(*map(lit, entries)), upper(code))


def coalesce_or_unknown(*cols: Column | str) -> Column:
    """Return the first non-null value in `cols`, defaulting to `UNKNOWN`."""
    return coalesce(*cols, lit(UNKNOWN))


def null_if_unknown(label: Column | str) -> Column:
    """Return `label`, or null if it equals `UNKNOWN`."""
    return nullif(label, lit(UNKNOWN))


def marital_status(code: Column | str) -> Column:
    return coalesce_or_unknown(map_code_to_label(trim(code), MARITAL_STATUSES))


def product_line(code: Column | str) -> Column:
    return coalesce_or_unknown(map_code_to_label(trim(code), PRODUCT_LINES))


def crm_gender(code: Column | str) -> Column:
    """Decode a CRM gender. The CRM only uses one-letter codes, so full words map to `UNKNOWN`."""
    return coalesce_or_unknown(map_code_to_label(trim(code), CRM_GENDERS))


def erp_gender(code: Column | str) -> Column:
    """Decode an ERP gender.

    To match the ERP, spaces exposed by removing invisible characters are only right-trimmed.
    """
    return coalesce_or_unknown(
        map_code_to_label(rtrim(remove_invisible_chars(trim(code))), ERP_GENDERS)
    )


def agreed_gender(from_crm: Column | str, from_erp: Column | str) -> Column:
    """Return the CRM gender (the system of record), falling back to the ERP if null or unknown."""
    return coalesce_or_unknown(null_if_unknown(from_crm), from_erp)


def country(spelling: Column | str) -> Column:
    """Standardize a country name. Unmapped countries are uppercased rather than discarded."""
    cleaned = trim(remove_invisible_chars(spelling))
    return coalesce_or_unknown(
        map_code_to_label(cleaned, {**COUNTRIES, UNKNOWN: [""]}), upper(cleaned)
    )
