"""Approximate aggregates using bounded-size sketches that merge map-side for any entity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    year,
)

from wellbook.fluids import FLUIDS, OIL, Fluid
from wellbook.functions.reshape import alias_columns
from wellbook.plans.warehouse.entities import (
    ENTITY_KEY,
    explode_by_entity,
    with_company_groups,
)
from wellbook.plans.warehouse.panel import PANEL_KEY

# 2^14 registers give a standard error of 0.8% in at most 16 KiB; small sets take far less.
_SKETCH_BITS = 14
# Limits the relative rank error of quantiles to 1/1000.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_monthly_well_sketches(
    fact: DataFrame, company_groups: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of producing wells for each fluid, entity and month."""

    def build_aggs(fluid: Fluid) -> dict[str, Column]:
        well_id = when(col(fluid.native_column) > 0, col("well_id"))
        return {
            "producing_rows": count(well_id),
            "wells": hll_sketch_agg(well_id, _SKETCH_BITS),
        }

    return _aggregate_by_entity_month(fact, company_groups, build_aggs).filter(
        col("producing_rows") > 0
    )


def estimate_distinct_wells(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct producing wells per year and overall ('all')."""
    spans = explode(array(year("period").cast("string"), lit("all")))
    exploded_df = sketches.withColumn("span", spans)
    return exploded_df.groupBy("fluid", "dimension", "entity_id", "span").agg(
        F.sum("producing_rows").alias("producing_rows"),
        hll_sketch_estimate(hll_union_agg("wells")).alias("approx_wells"),
    )


def estimate_rate_quantiles(fact: DataFrame, company_groups: DataFrame) -> DataFrame:
    """Estimate daily rate quantiles, in bbl or m3, across each entity's producing wells."""

    def build_aggs(fluid: Fluid) -> dict[str, Column]:
        native_volume = col(fluid.native_column)
        rate = when(
            native_volume > 0, fluid.to_base(native_volume) / col("days_in_month")
        )
        quantiles = percentile_approx(
            rate, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        quantile_cols = {name: quantiles[i] for i, name in enumerate(_QUANTILES)}
        return {"rate_count": count(rate), **quantile_cols, "max_rate": F.max(rate)}

    return _aggregate_by_entity_month(fact, company_groups, build_aggs).filter(
        col("rate_count") > 0
    )


def _aggregate_by_entity_month(
    fact: DataFrame,
    company_groups: DataFrame,
    build_aggs: Callable[[Fluid], dict[str, Column]],
) -> DataFrame:
    """Aggregate both fluids by entity and month in one pass, then unpivot to one row per fluid."""
    fluid_structs = [
        struct(*alias_columns({"fluid": fluid.name, **build_aggs(fluid)}))
        for fluid in FLUIDS
    ]
    return (
        explode_by_entity(with_company_groups(fact, company_groups))
        .groupBy(*ENTITY_KEY, "period")
        .agg(array(*fluid_structs).alias("fluids"))
        .select(*ENTITY_KEY, "period", inline("fluids"))
        .select(*PANEL_KEY, *build_aggs(OIL))
    )
