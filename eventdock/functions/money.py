"""Monetary amounts are validated as doubles, then stored and summed as decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, when

from eventdock.functions import ColumnOrName, as_column

TOTAL_TYPE = "decimal(22,2)"


def parse_money(text: ColumnOrName, keep_sign: bool = False) -> Column:
    """Parse the digits and decimal points in ``text`` as a double, or return null if invalid.

    This strips currency symbols and thousands separators, but also exponent markers, decimal commas
    and, unless ``keep_sign`` is set, the minus sign.
    """
    allowed_chars = "0123456789.-" if keep_sign else "0123456789."
    # Fast path: nearly all values are already clean, and a trim checks that faster than a regex.
    is_clean = btrim(text, lit(allowed_chars)) == ""
    stripped = regexp_replace(text, f"[^{allowed_chars}]", "")
    return when(is_clean, as_column(text)).otherwise(stripped).try_cast("double")


def total(amount: ColumnOrName) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
