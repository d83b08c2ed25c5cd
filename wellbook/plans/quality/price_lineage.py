"""Check that a stored price table matches its source pages and has no rows from other loads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    struct,
)

from wellbook.fluids import FLUID_NAMES, OIL
from wellbook.functions.numbers import is_finite
from wellbook.functions.reshape import alias_columns
from wellbook.functions.rules import all_of, is_not_true, pass_or_fail
from wellbook.plans.warehouse.entities import fill_missing_id

PRICE_MANIFEST_SCHEMA = """
    product string, expected_rows bigint, expected struct<
        source_sha256: string, snapshot_id: string, source_updated_at: date,
        retrieved_at: timestamp, source_url: string, benchmark: string, currency: string,
        accepted_cutoff: date, energy_basis: string, price_unit: string>
"""

# Lineage columns identify a quote's source page; series columns identify its price series.
_LINEAGE_COLUMNS = ["source_sha256", "snapshot_id", "source_updated_at", "retrieved_at"]
_SERIES_COLUMNS = [
    "source_url",
    "benchmark",
    "currency",
    "accepted_cutoff",
    "energy_basis",
    "price_unit",
]


def build_price_manifest(snapshot: DataFrame) -> DataFrame:
    """Build a snapshot's manifest before it is stored, with one row per product (at most two)."""
    return snapshot.groupBy("product").agg(
        count("*").alias("expected_rows"),
        F.max(struct(*_LINEAGE_COLUMNS, *_SERIES_COLUMNS)).alias("expected"),
    )


def check_price_lineage(
    prices: DataFrame, manifest: DataFrame, cutoff: date
) -> DataFrame:
    """Validate stored quotes against a manifest from :func:`build_price_manifest`.

    The result covers both fluids and any other product found in ``prices``.
    """
    period, price = col("periodo"), col("price")
    violation_counts = {
        "lineage_mismatches": count_if(
            is_not_true(all_of(map(_matches_expected, _LINEAGE_COLUMNS)))
        ),
        "series_mismatches": count_if(
            is_not_true(all_of(map(_matches_expected, _SERIES_COLUMNS)))
        ),
        "invalid_rows": count_if(
            is_not_true(is_finite(price) & (price > 0) & (period <= cutoff))
        ),
        "duplicate_rows": count("*") - count_distinct(period),
    }
    counts = {
        "row_count": count("*"),
        **violation_counts,
        "cutoff_rows": count_if(period == cutoff),
    }
    product_stats = (
        prices.join(broadcast(manifest), "product", "left")
        .groupBy(fill_missing_id("product").alias("product"))
        .agg(*alias_columns(counts))
    )
    one_row = prices.sparkSession.range(1, numPartitions=1)
    expected_products = one_row.select(explode(lit(FLUID_NAMES)).alias("product"))
    results = expected_products.join(product_stats, "product", "full").join(
        manifest, "product", "left"
    )
    is_complete = (col("row_count") == col("expected_rows")) & (col("cutoff_rows") == 1)
    status = pass_or_fail(
        is_complete & all_of(col(name) == 0 for name in violation_counts)
    ).alias("status")
    return results.fillna(0, list(counts)).select(
        "product", "expected_rows", *counts, status
    )


def _matches_expected(field: str) -> Column:
    actual = col(field)
    expected = col("expected")[field]
    if field == "price_unit":
        return lower(actual) == lower(expected)
    if field == "energy_basis":
        return (actual == expected) | (
            (col("product") == OIL.name) & actual.eqNullSafe(expected)
        )
    return actual == expected
