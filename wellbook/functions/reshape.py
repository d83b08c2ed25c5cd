"""Expressions for aliasing columns and unpivoting from wide to long format."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, when

from wellbook.fluids import GAS, OIL, Fluid


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column with its key; non-column values become literals."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one row per variant in a single pass; all variants must have the same columns."""
    return inline(array(*[struct(*alias_columns(variant)) for variant in variants]))


def by_fluid(value_fn: Callable[[Fluid], Any], column: str = "fluid") -> Column:
    """Return ``value_fn(fluid)`` for the fluid named in ``column``; null for an unknown fluid."""
    fluid_name = col(column)
    return when(fluid_name == OIL.name, value_fn(OIL)).when(
        fluid_name == GAS.name, value_fn(GAS)
    )
