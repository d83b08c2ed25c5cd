"""Sparse rollups and dimension tables by legal company and area, plus the headline rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    struct,
    try_divide,
    unix_date,
    when,
)

from wellbook.fluids import OIL
from wellbook.functions.calendar import days_in_month
from wellbook.functions.hashing import surrogate_key
from wellbook.functions.reshape import alias_columns
from wellbook.plans.warehouse.cells import with_well_counts
from wellbook.plans.warehouse.facts import MEASURES

# Maps each distinct well count in a rollup to the cell-level row count it is derived from.
WELL_COUNTERS = {"well_count": "row_count", "wells_with_oil": "oil_positive_rows"}


def build_company_month(cells: DataFrame) -> DataFrame:
    """Sum production and count wells per legal company and month; null ids form their own group."""
    return _aggregate_entity_month(cells, "company")


def area_month(cells: DataFrame) -> DataFrame:
    """Sum production and count wells and companies per area and month."""
    return _aggregate_entity_month(cells, "area", company_count="company_id")


def dim_company(fact: DataFrame) -> DataFrame:
    """Build the legal company dimension: current name, well count and active date range."""
    return _build_dimension(fact, "company", well_count="well_id")


def dim_area(fact: DataFrame) -> DataFrame:
    """Build the area dimension: current name, well and company counts and active date range."""
    return _build_dimension(
        fact, "area", well_count="well_id", company_count="company_id"
    )


def headline_rate(fact: DataFrame) -> DataFrame:
    """Compute the latest month's oil rate per calendar day and per effective well day."""
    monthly_df = fact.groupBy("period").agg(
        count("*").alias("row_count"),
        F.sum("oil_m3").alias("oil_m3"),
        F.sum("effective_days").alias("effective_days"),
        F.max("batched_at").alias("last_batched_at"),
        F.max("data_date").alias("last_data_date"),
    )
    rate = col("oil_m3") / days_in_month("period")
    productivity = try_divide("oil_m3", "effective_days")
    latest_df = monthly_df.orderBy(desc("period")).limit(1)
    return latest_df.select(
        "period",
        days_in_month("period").alias("days_in_month"),
        "row_count",
        "oil_m3",
        "effective_days",
        rate.alias("rate_m3_per_day"),
        OIL.to_base(rate).alias("rate_bbl_per_day"),
        productivity.alias("productivity_m3_per_day"),
        OIL.to_base(productivity).alias("productivity_bbl_per_day"),
        "last_batched_at",
        "last_data_date",
    )


def latest_name(name_col: str, period_col: str) -> Column:
    """Return an aggregate for the latest non-null name, breaking ties by the smallest name."""
    sort_struct = struct(
        (-unix_date(period_col)).alias("age"), col(name_col).alias("name")
    )
    return F.min(when(col(name_col).isNotNull(), sort_struct))["name"]


def _aggregate_entity_month(
    cells: DataFrame, entity: str, **distinct_cols: str
) -> DataFrame:
    """Aggregate cells by ``entity`` and period, adding distinct counts of ``distinct_cols``."""
    id_col = f"{entity}_id"
    name_col = f"{entity}_name"
    aggs = {
        name_col: F.max(name_col),
        "days_in_month": days_in_month("period"),
        "row_count": F.sum("row_count"),
        "well_count": F.sum("well_count"),
        **{alias: count_distinct(column) for alias, column in distinct_cols.items()},
        "wells_with_oil": F.sum("wells_with_oil"),
        **{measure: F.sum(measure) for measure in MEASURES},
        "last_batched_at": F.max("last_batched_at"),
        "last_data_date": F.max("last_data_date"),
    }
    counts_df = with_well_counts(cells, [id_col], **WELL_COUNTERS)
    monthly_df = counts_df.groupBy(id_col, "period").agg(*alias_columns(aggs))
    return monthly_df.select(
        surrogate_key("period", id_col).alias(f"{entity}_month_id"), "*"
    )


def _build_dimension(fact: DataFrame, entity: str, **distinct_cols: str) -> DataFrame:
    """Build a dimension table, pre-aggregating by well so names are compared on far fewer rows."""
    id_col = f"{entity}_id"
    name_col = f"{entity}_name"
    date_ranges_df = fact.groupBy(id_col, name_col, *distinct_cols.values()).agg(
        F.min("period").alias("since"), F.max("period").alias("until")
    )
    return date_ranges_df.groupBy(id_col).agg(
        latest_name(name_col, "until").alias(name_col),
        *[
            count_distinct(column).alias(alias)
            for alias, column in distinct_cols.items()
        ],
        F.min("since").alias("first_period"),
        F.max("until").alias("last_period"),
    )
