"""Column expressions that normalize CRM and ERP business keys for joins."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    rtrim,
    substr,
    substring,
    translate,
    upper,
    when,
)

# Prefix on some customer numbers in the ERP demographics table.
ERP_CUSTOMER_PREFIX = "NAS"
# A CRM product key is a category code of this length, one separator and the product number.
CATEGORY_CODE_LENGTH = 5


def match_key(key: Column | str) -> Column:
    """Normalize a string join key. The source systems ignore case and trailing spaces."""
    return upper(rtrim(key))


def version_group(product_key: Column | str) -> Column:
    """Return the grouping key for a product's versions: the normalized full CRM key.

    Null keys form one group. Its sentinel is a single space, which cannot collide with a normalized
    key because those are right-trimmed.
    """
    return coalesce(match_key(product_key), lit(" "))


def category_id(product_key: Column | str) -> Column:
    """Extract the ERP category id from a CRM product key: `NV-CP-XA-01` -> `NV_CP`."""
    return translate(substring(product_key, 1, CATEGORY_CODE_LENGTH), "-", "_")


def product_number(product_key: Column | str) -> Column:
    """Extract the product number that orders reference: `NV-CP-XA-01` -> `XA-01`."""
    return substr(product_key, lit(CATEGORY_CODE_LENGTH + 2))


def without_erp_prefix(customer_id: Column) -> Column:
    """Convert an ERP demographics id to its CRM key: `NASKV01` -> `KV01`."""
    has_prefix = upper(customer_id).startswith(ERP_CUSTOMER_PREFIX)
    stripped = substr(customer_id, lit(len(ERP_CUSTOMER_PREFIX) + 1))
    return when(has_prefix, stripped).otherwise(customer_id)


def without_hyphens(customer_id: Column | str) -> Column:
    """Convert an ERP location id to its CRM key: `KV-01` -> `KV01`."""
    return replace(customer_id, lit("-"))
