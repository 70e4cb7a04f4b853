"""String helpers. Whitespace and digits refer to ASCII characters only."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

from eventdock.functions import ColumnOrName, as_column


def matches(text: Column, pattern: str) -> Column:
    """Return true where ``text`` fully matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_whitespace(text: ColumnOrName, usual: Sequence[str] = ()) -> Column:
    """Remove all whitespace, including internal. Known-clean values in ``usual`` skip the regex."""
    text = as_column(text)
    return when(text.isin(*usual), text).otherwise(regexp_replace(text, r"\s+", ""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z only. ``lower`` would also convert non-ASCII letters, some of them to ASCII."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_blank(text: Column) -> Column:
    """Return true where ``text`` is empty or contains only whitespace."""
    return matches(text, r"\s*")


def single_line(text: ColumnOrName) -> Column:
    """Replace each CR or LF with a space."""
    space = lit(" ")
    return replace(replace(text, lit("\r"), space), lit("\n"), space)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer as ``data_type``. Return null on bad input or overflow."""
    # The cast is strict enough, except that it ignores leading and trailing whitespace.
    first_char = substring(text, 1, 1)
    last_char = substring(text, -1, 1)
    return when(
        first_char.between("+", "9") & last_char.between("0", "9"),
        text.try_cast(data_type),
    )
