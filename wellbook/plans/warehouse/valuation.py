"""Gross value of production at the same month's benchmark price.

A value is null, never zero, when the price or volume is missing or invalid. A null well value
propagates to every total that includes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, when

from wellbook.fluids import FLUIDS, GAS
from wellbook.functions.numbers import zero_if_null, percent_change, strict_sum
from wellbook.functions.reshape import alias_columns, explode_variants
from wellbook.functions.rules import first_matching_label
from wellbook.operators.timeline import COMPARISON_LAGS, Timeline
from wellbook.plans.warehouse.entities import (
    AREA,
    BASIN,
    BASIN_ID,
    COMPANY,
    fill_missing_id,
)

WELL_VALUATION_COLUMNS = """
    well_id year month period company_id area_id oil_bbl oil_price oil_usd oil_status
    gas_m3 gas_mmbtu gas_price gas_usd gas_status
""".split()


def well_valuation(fact: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value each fact row using ``resolve_monthly_quotes`` output; a status explains any null."""
    derived_cols = {"gas_mmbtu": GAS.to_priced(_valid_volume(GAS.native_column))}
    for fluid in FLUIDS:
        volume = _valid_volume(fluid.native_column)
        price = col(f"{fluid.name}_price")
        errors = {"missing_price": price.isNull(), "invalid_volume": volume.isNull()}
        derived_cols |= {
            f"{fluid.name}_{fluid.base_unit}": fluid.to_base(col(fluid.native_column)),
            f"{fluid.name}_usd": fluid.to_priced(volume) * price,
            f"{fluid.name}_status": coalesce(
                f"{fluid.name}_price_fault",
                first_matching_label(errors, otherwise=fluid.valued_status),
            ),
        }
    priced_df = fact.join(broadcast(quotes), "period", "left")
    return priced_df.withColumns(derived_cols).select(*WELL_VALUATION_COLUMNS)


def valuation_coverage(valuation: DataFrame) -> DataFrame:
    """Aggregate by fluid, month and valuation status to help diagnose null totals."""
    fluid_rows = explode_variants(
        {
            "fluid": fluid.name,
            "volume": col(f"{fluid.name}_{fluid.base_unit}") / fluid.base_per_volume,
            **{
                name: col(f"{fluid.name}_{name}") for name in ("status", "price", "usd")
            },
        }
        for fluid in FLUIDS
    )
    return (
        valuation.select("period", fluid_rows)
        .groupBy("fluid", "period", "status")
        .agg(
            count("*").alias("fact_rows"),
            zero_if_null(F.sum("volume")).alias("volume"),
            F.max("price").alias("price_usd"),
            F.sum("usd").alias("value_usd"),
        )
    )


def compute_entity_valuation(valuation: DataFrame) -> DataFrame:
    """Sum :func:`well_valuation` by basin, legal company and area, with changes and YTD.

    The result is sparse: a month without fact rows is omitted and is not a comparison baseline.
    """
    entity_key = ["entity_type", "entity_id"]
    ids = {
        BASIN: BASIN_ID,
        COMPANY: fill_missing_id("company_id"),
        AREA: fill_missing_id("area_id"),
    }
    entity_rows = explode_variants(
        {"entity_type": kind, "entity_id": key} for kind, key in ids.items()
    )
    exploded_df = valuation.select("*", entity_rows)
    totals_df = exploded_df.groupBy(*entity_key, "period").agg(
        *[F.sum(name).alias(name) for name in ("oil_bbl", "gas_m3")],
        *[strict_sum(name).alias(name) for name in ("gas_mmbtu", "oil_usd", "gas_usd")],
    )

    # Repartition by entity so the YTD and lag windows share a single shuffle.
    timeline = Timeline("entity_id", "entity_type")
    totals_df = timeline.with_year_to_date(
        totals_df.repartition(*entity_key), oil_ytd_usd="oil_usd", gas_ytd_usd="gas_usd"
    )
    metrics = {}
    for fluid in FLUIDS:
        usd = col(f"{fluid.name}_usd")
        ytd = col(f"{fluid.name}_ytd_usd")
        metrics |= {f"{fluid.name}_usd": usd, f"{fluid.name}_ytd_usd": ytd}
        for comparison, lag_months in COMPARISON_LAGS.items():
            prior_usd = timeline.earlier(usd, lag_months)
            metrics[f"{fluid.name}_{comparison}_delta"] = usd - prior_usd
            metrics[f"{fluid.name}_{comparison}_pct"] = percent_change(usd, prior_usd)
        metrics[f"{fluid.name}_ytd_pct"] = percent_change(
            ytd, timeline.earlier(ytd, 12)
        )
    return totals_df.select(
        *entity_key, "period", "oil_bbl", "gas_m3", "gas_mmbtu", *alias_columns(metrics)
    )


def _valid_volume(column: str) -> Column:
    return when(col(column) >= 0, col(column))
