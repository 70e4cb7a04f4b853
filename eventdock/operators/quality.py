"""Data quality rules that split cleaned rows into valid and rejected ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnotnull, isnull, try_divide

from eventdock.functions.logic import first_match
from eventdock.schema import EVENT_TYPES, MONEY_PRECISION

AMOUNT_TOLERANCE = 0.01


class Rule(NamedTuple):
    """A rule that rejects a row with ``code`` if ``fails_when``, SQL text or a column, is true.

    A condition that evaluates to null does not reject the row.
    """

    code: str
    fails_when: str | Column

    def fires(self) -> Column:
        """Return the failure condition as a column."""
        return (
            expr(self.fails_when)
            if isinstance(self.fails_when, str)
            else self.fails_when
        )


# Event validity checks. The code of the first failing rule is recorded in the quarantine.
QUALITY_RULES = (
    Rule("missing_event_id", "coalesce(event_id, '') = ''"),
    Rule("bad_event_time", "event_time IS NULL"),
    Rule("bad_event_type", f"event_type NOT IN {EVENT_TYPES}"),
    Rule("missing_user_id", "user_id IS NULL"),
    Rule("missing_product_id", "product_id IS NULL"),
    Rule("bad_price", "(price >= 0) IS NOT TRUE"),
    Rule("bad_quantity", "(quantity >= 1) IS NOT TRUE"),
    Rule("bad_total_amount", "(total_amount >= 0) IS NOT TRUE"),
    Rule(
        "purchase_amount_mismatch",
        f"event_type = 'purchase' AND abs(total_amount - price * quantity) > {AMOUNT_TOLERANCE}",
    ),
)

# Catch rows that pass the quality rules but violate the event table's constraints. One such row
# would fail its whole micro-batch, and again on every restart. Amounts overflow from half a cent
# below their column's limit, because they round up to it.
CONSTRAINT_RULES = (
    *(
        Rule(f"null_{name}", f"{name} IS NULL")
        for name in ("session_id", "event_type", "product_name", "category")
    ),
    *(
        Rule(f"{name}_overflow", f"{name} >= {10 ** (precision - 2)} - 0.005")
        for name, precision in MONEY_PRECISION.items()
    ),
)

DEFAULT_RULES = (*QUALITY_RULES, *CONSTRAINT_RULES)


def label(cleaned_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``dq_error``: the code of the first rule that the row fails, or null."""
    if not rules:
        raise ValueError("At least one rule is needed")
    return cleaned_df.withColumn(
        "dq_error", first_match((rule.fires(), rule.code) for rule in rules)
    )


def filter_valid_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that pass all rules, without the ``dq_error`` column."""
    return labelled_df.filter(isnull("dq_error")).drop("dq_error")


def rejected_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that fail a rule, with their error code."""
    return labelled_df.filter(isnotnull("dq_error"))


def rejection_counts() -> list[Column]:
    """Return the ``n_rows``, ``rejected`` and ``error_rate`` aggregates for labelled rows."""
    n_rows = count("*")
    n_rejected = count("dq_error")
    error_rate = try_divide(n_rejected, n_rows)
    return [
        n_rows.alias("n_rows"),
        n_rejected.alias("rejected"),
        error_rate.alias("error_rate"),
    ]
