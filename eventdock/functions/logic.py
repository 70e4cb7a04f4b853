"""Helpers for composing column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, when


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs, defaulting to null."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a plain projection duplicates a column's expression wherever the
    filter references it. Spark can't push a filter through this single-row generator.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
