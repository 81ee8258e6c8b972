"""Column expressions for amounts and quantities. Money is in whole units, computed as bigint."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value.cast("bigint"))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return `quantity * abs(price)`, falling back to `amount` if it is positive."""
    return coalesce(quantity * F.abs(price.cast("bigint")), _positive_or_null(amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return `price` if it is positive, otherwise `amount / quantity` truncated toward zero."""
    unit_price = call_function(
        "div", amount.cast("bigint"), when(quantity != 0, quantity)
    )
    return coalesce(_positive_or_null(price), unit_price)


def margin(amount: Column, quantity: Column, unit_cost: Column) -> Column:
    """Return an order line's amount minus its cost, or null if any input is null."""
    return amount - quantity.cast("bigint") * unit_cost


def total(value: Column | str) -> Column:
    """Sum the non-null values of a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
