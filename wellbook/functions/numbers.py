"""Numeric expressions that propagate nulls and tolerate floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    greatest,
    isnotnull,
    lit,
    rint,
    try_divide,
    when,
)

# Smaller differences are floating-point error caused by summation order, not real changes.
CHANGE_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace a value with zero if its magnitude is below ``tolerance``."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def denoised_difference(value: Column, baseline: Column) -> Column:
    """Subtract ``baseline``, treating differences below ``CHANGE_TOLERANCE`` as zero."""
    return snap_to_zero(value - baseline, CHANGE_TOLERANCE)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null unless ``total`` is positive."""
    return when(total > 0, try_divide(part * 100.0, total))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percentage change from ``baseline``; null unless ``baseline`` is positive."""
    return percent(value - baseline, baseline)


def trend(delta: Column) -> Column:
    """Label a change as positive, negative or neutral; null is neutral."""
    return when(delta > 0, "positive").when(delta < 0, "negative").otherwise("neutral")


def sort_key(value: Column, decimals: int = 6) -> Column:
    """Build a sort key that ties at ``decimals`` places, so float error doesn't affect ordering."""
    return rint(value * 10.0**decimals)


def exceeds_tolerance(
    left: Column, right: Column, abs_tol: float, scale: Column
) -> Column:
    """Check whether two values differ by more than both ``abs_tol`` and ``1e-10 * abs(scale)``."""
    return F.abs(left - right) > greatest(lit(abs_tol), F.abs(scale) * 1e-10)


def strict_sum(value: Column | str) -> Column:
    """Sum a group, returning null if any of its values is null."""
    return when(bool_and(isnotnull(value)), F.sum(value))
