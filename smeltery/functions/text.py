"""Column expressions for cleaning free text."""

from pyspark.sql import Column
from pyspark.sql.functions import endswith, lit, startswith, translate

# The invisible characters that ERP exports leave in fields: tab, LF, CR and no-break space.
INVISIBLE_CHARACTERS = "\t\n\r\N{NO-BREAK SPACE}"


def remove_invisible_chars(text: Column | str) -> Column:
    """Remove all tabs, line breaks and no-break spaces from `text`."""
    return translate(text, INVISIBLE_CHARACTERS, "")


def is_padded(text: Column | str) -> Column:
    """Check whether `text` has a leading or trailing ASCII space. Null input returns null."""
    return startswith(text, lit(" ")) | endswith(text, lit(" "))
