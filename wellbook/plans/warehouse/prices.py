"""Staging transformations for the loaded benchmark prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    dayofmonth,
    lit,
    struct,
    when,
)

from wellbook.fluids import FLUIDS, GAS, OIL
from wellbook.functions.calendar import in_window, utc_date
from wellbook.functions.numbers import finite_or_null, is_finite
from wellbook.functions.reshape import by_fluid, alias_columns, explode_variants
from wellbook.functions.rules import all_of, is_not_true, first_matching_label, holds
from wellbook.functions.text import is_full_match
from wellbook.operators.checks import find_duplicate_keys
from wellbook.settings import MonthWindow, Settings

VALIDITY_COLUMNS = """
    product period benchmark energy_basis price price_valid is_ambiguous provenance_ok
""".split()


def validity_requirements() -> dict[str, Column]:
    """Return the named conditions a quote must meet to be used for valuation."""
    price, unit = col("price"), col("price_unit")
    unit_checks = {
        OIL: unit == OIL.price_unit,
        GAS: is_full_match(unit, f"(?i){GAS.price_unit}"),
    }
    basis = col("energy_basis")
    return {
        "positive_price": is_finite(price) & (price > 0),
        "in_usd": col("currency") == "USD",
        "within_cutoff": col("periodo") <= col("accepted_cutoff"),
        "product_benchmark": col("benchmark")
        == by_fluid(lambda f: f.benchmark, "product"),
        "product_unit": by_fluid(unit_checks.get, "product"),
        "product_energy_basis": by_fluid(
            lambda f: basis.eqNullSafe(f.energy_basis), "product"
        ),
    }


def provenance_requirements(settings: Settings) -> dict[str, Column]:
    """Return the named conditions a quote must meet to be traceable to its source page."""
    return {
        "source_hash": is_full_match(col("source_sha256"), "[0-9a-f]{64}"),
        "snapshot_id": col("snapshot_id") == col("source_sha256"),
        "source_url": col("source_url")
        == concat(lit(settings.price_source_url), "product"),
        "month_start": dayofmonth("periodo") == 1,
        "released_before_retrieval": col("source_updated_at")
        <= utc_date("retrieved_at"),
        "retrieved_before_now": col("retrieved_at") <= settings.now,
    }


def price_is_valid() -> Column:
    """Check all :func:`validity_requirements`, treating null as false."""
    return holds(all_of(validity_requirements().values()))


def provenance_is_valid(settings: Settings) -> Column:
    """Check all :func:`provenance_requirements`, treating null as false."""
    return holds(all_of(provenance_requirements(settings).values()))


def flag_prices(prices: DataFrame, settings: Settings) -> DataFrame:
    """Add validity, ambiguity (duplicate product and month) and provenance flags to each quote."""
    keyed_df = prices.withColumn("_month", struct("product", "periodo"))
    duplicates_df = find_duplicate_keys(keyed_df, ["_month"]).select(
        "_month", "excess_rows"
    )
    flags = {
        "period": col("periodo"),
        "price": finite_or_null(col("price")),
        "price_valid": price_is_valid(),
        "is_ambiguous": col("excess_rows").isNotNull(),
        "provenance_ok": provenance_is_valid(settings),
    }
    return (
        keyed_df.join(duplicates_df, "_month", "left")
        .withColumns(flags)
        .drop("_month", "excess_rows")
    )


def resolve_monthly_quotes(prices: DataFrame, window: MonthWindow) -> DataFrame:
    """Resolve each fluid's monthly price into at most one row per month, safe to broadcast.

    For each fluid, ``*_price`` is the usable price and ``*_price_fault`` explains a null price.
    ``*_quote_rows``, ``*_quote_price`` and ``*_any_valid`` describe the loaded quotes. A month with
    duplicate quotes has no price, even if they agree, and missing prices are never imputed.
    """
    is_valid = col("price_valid")
    aggs = {}
    for fluid in FLUIDS:
        matches_fluid = col("product") == fluid.name
        has_single_quote = count_if(matches_fluid) == 1
        any_valid = holds(bool_or(matches_fluid & is_valid))
        has_benchmark = bool_or(matches_fluid & (col("benchmark") == fluid.benchmark))
        errors = {"missing_price": is_not_true(has_single_quote & has_benchmark)}
        if fluid.energy_basis:
            has_basis = bool_or(
                matches_fluid & (col("energy_basis") == fluid.energy_basis)
            )
            errors["invalid_energy_basis"] = is_not_true(has_basis)
        quote_price = when(
            has_single_quote, F.max(when(matches_fluid, finite_or_null(col("price"))))
        )
        aggs |= {
            f"{fluid.name}_price": when(any_valid, quote_price),
            f"{fluid.name}_price_fault": first_matching_label(
                {**errors, "invalid_price": ~any_valid}
            ),
            f"{fluid.name}_quote_rows": count_if(matches_fluid),
            f"{fluid.name}_quote_price": quote_price,
            f"{fluid.name}_any_valid": any_valid,
        }
    month = col("periodo")
    return (
        prices.filter(in_window(month, window) & (dayofmonth(month) == 1))
        .withColumn("price_valid", price_is_valid())
        .groupBy(month.alias("period"))
        .agg(*alias_columns(aggs))
    )


def unpivot_quotes_by_fluid(quotes: DataFrame) -> DataFrame:
    """Unpivot :func:`resolve_monthly_quotes` output to one row per fluid and month."""
    quote_cols = ("price", "quote_rows", "quote_price", "any_valid")
    fluid_rows = explode_variants(
        {
            "fluid": fluid.name,
            **{name: col(f"{fluid.name}_{name}") for name in quote_cols},
        }
        for fluid in FLUIDS
    )
    return quotes.select("period", fluid_rows)
