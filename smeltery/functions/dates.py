"""Column expressions for dates and the CRM's integer date codes (yyyymmdd)."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    lit,
    month,
    trunc,
    try_make_timestamp_ntz,
    when,
)

# Plausible range for order, ship and due dates.
MIN_PLAUSIBLE_DATE = date(1900, 1, 1)
MAX_PLAUSIBLE_DATE = date(2050, 1, 1)

EIGHT_DIGIT_RANGE = (10_000_000, 99_999_999)
NEGATIVE_SEVEN_DIGIT_RANGE = (-9_999_999, -1_000_000)


def day_from_code(code: Column) -> Column:
    """Convert an eight-digit yyyymmdd code to a date, or null if the code is invalid.

    This runs three times per order line. Arithmetic is cheaper than string formatting and parsing,
    and using each part only once keeps the generated code small enough for the JVM to compile.
    """
    year, year_month = (
        call_function("div", code, lit(divisor)).cast("int")
        for divisor in (10_000, 100)
    )
    timestamp = try_make_timestamp_ntz(
        year, year_month % 100, code % 100, *[lit(0)] * 3
    )
    return when(code.between(*EIGHT_DIGIT_RANGE), timestamp.cast("date"))


def date_to_yyyymmdd(day: Column | str) -> Column:
    return F.year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def is_impossible_code(code: Column, day: Column | None = None) -> Column:
    """Check whether `code` is eight characters long but not a valid date, such as 20230229.

    Pass the result of `day_from_code` as `day` if it has already been computed.
    """
    has_valid_length = code.between(*EIGHT_DIGIT_RANGE) | code.between(
        *NEGATIVE_SEVEN_DIGIT_RANGE
    )
    return has_valid_length & (day_from_code(code) if day is None else day).isNull()


def null_if_after(day: Column, max_date: date) -> Column:
    """Return `day`, or null if it is after `max_date`."""
    return when(day <= max_date, day)


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def completed_years(born: Column | str, day: Column | str) -> Column:
    """Return the age in whole years on `day`, or null if `day` is before birth.

    In non-leap years, a 29 February birthday counts as 1 March.
    """
    difference = date_to_yyyymmdd(day) - date_to_yyyymmdd(born)
    return when(difference >= 0, (difference / 10_000).cast("int"))
