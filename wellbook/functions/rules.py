"""Build status and reason columns from labelled conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_not_true(condition: Column) -> Column:
    """Check whether a condition is false or null."""
    return ~holds(condition)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated labels of all matching rules; empty if none match."""
    return concat_ws(",", *[when(rules[label], label) for label in sorted(rules)])


def pass_or_fail(condition: Column) -> Column:
    """Return 'pass' where the condition is true, otherwise 'fail'."""
    return when(condition, "pass").otherwise("fail")
