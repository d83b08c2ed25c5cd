"""The entities that production is reported under: the basin, companies and areas.

Companies are shown under their commercial group while a grouping rule is in effect. Rows without
an id or a name get a placeholder, so that company and area totals always add up to the basin total.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    last_day,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from wellbook.functions.parsing import parse_date
from wellbook.functions.reshape import explode_variants
from wellbook.operators.intervals import point_in_time_join
from wellbook.plans.warehouse.rollups import latest_name

BASIN, COMPANY, AREA = DIMENSIONS = ("basin", "company", "area")
SUB_BASIN_DIMENSIONS = (COMPANY, AREA)
ENTITY_KEY = ["entity_id", "dimension"]
RULE_PERIOD_COLUMNS = ("first_period", "last_period")

# The id and name of the grand total, and the placeholders for undeclared ids and names.
BASIN_ID = "total"
BASIN_NAME = "Total"
MISSING_ID = "__missing__"
MISSING_COMPANY_NAME = "Sin operador declarado"
MISSING_AREA_NAME = "Sin área declarada"


def fill_missing_id(column: str) -> Column:
    """Replace a null id with the placeholder. An empty string is treated as a valid id."""
    return coalesce(column, lit(MISSING_ID))


def normalize_group_rules(groups: DataFrame) -> DataFrame:
    """Return the distinct grouping rules with their ``first_period`` and ``last_period``.

    A rule applies to months that start within its date range. An empty or null end date makes it
    open-ended; any other unparseable bound yields a null period, so the rule never applies.
    """
    start, end = (parse_date(col(name)) for name in ("valid_from", "valid_to"))
    is_open_ended = coalesce("valid_to", lit("")) == ""
    rules = groups.select(
        col("legal_operator_id").alias("company_id"),
        col("operator_group_id").alias("group_id"),
        col("operator_group_name").alias("group_name"),
        "rule_version",
        (last_day(start - 1) + 1).alias("first_period"),
        trunc(when(is_open_ended, date.max).otherwise(end), "month").alias(
            "last_period"
        ),
    )
    return rules.dropna(subset="company_id").distinct()


def with_company_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group_id``, ``group_name`` and ``rule_version`` from the rule in effect in each period.

    A company may change groups over time. Overlapping rules for a company-month are rejected.
    """
    return point_in_time_join(
        rows,
        normalize_group_rules(groups),
        ["company_id"],
        "period",
        *RULE_PERIOD_COLUMNS,
    )


def entity_id(dimension: str) -> Column:
    """Return a row's reporting entity id. Companies require :func:`with_company_groups` first."""
    if dimension == COMPANY:
        return coalesce("group_id", fill_missing_id("company_id"))
    return fill_missing_id("area_id") if dimension == AREA else lit(BASIN_ID)


def entity_name(dimension: str) -> Column:
    """Return a row's reporting entity name. Companies require :func:`with_company_groups` first."""
    if dimension == COMPANY:
        return coalesce("group_name", "company_name", lit(MISSING_COMPANY_NAME))
    if dimension == AREA:
        return coalesce("area_name", lit(MISSING_AREA_NAME))
    return lit(BASIN_NAME)


def explode_by_entity(
    rows: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Explode each row into one row per reporting entity, adding ``dimension`` and ``entity_id``."""
    entities = explode_variants(
        {"dimension": dimension, "entity_id": entity_id(dimension)}
        for dimension in dimensions
    )
    return rows.select("*", entities)


def explode_by_legal_entity(
    rows: DataFrame, attributes: Sequence[str] = ("id",)
) -> DataFrame:
    """Explode each row by its declared company and area, without applying groups or placeholders."""
    entities = explode_variants(
        {
            "dimension": dimension,
            **{
                f"entity_{attribute}": col(f"{dimension}_{attribute}")
                for attribute in attributes
            },
        }
        for dimension in SUB_BASIN_DIMENSIONS
    )
    return rows.select("*", entities)


def get_latest_entity_names(
    cells: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each entity's latest name, which is used for its entire history."""
    name_variants = _collect_name_variants(cells, dimensions)
    return name_variants.groupBy(*ENTITY_KEY).agg(
        latest_name("spelling", "until").alias("entity_name")
    )


def build_entity_directory(
    grouped_cells: DataFrame,
    listed_dimensions: Sequence[str] = DIMENSIONS,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """List every entity with its current name, grouping rule version and underlying legal companies.

    Legal companies are only collected for ``listed_dimensions``. The basin's list contains every
    company, so omit that dimension unless it is needed.
    """
    legal_company = struct(
        fill_missing_id("company_id").alias("id"),
        coalesce("company_name", lit(MISSING_COMPANY_NAME)).alias("name"),
    )
    listed_company = when(
        col("dimension").isin(*listed_dimensions), legal_company
    ).alias("legal")
    name_variants = _collect_name_variants(
        grouped_cells, DIMENSIONS, listed_company, "rule_version", *partition_by
    )
    companies = sort_array(collect_set("legal"))
    entries = transform(
        companies, lambda company: concat_ws("=", company["id"], company["name"])
    )
    return name_variants.groupBy(*partition_by, "dimension", "entity_id").agg(
        latest_name("spelling", "until").alias("entity_name"),
        F.max("until").alias("name_period"),
        F.max("rule_version").alias("rule_version"),
        array_join(entries, "|").alias("legal_companies"),
    )


def _collect_name_variants(
    cells: DataFrame, dimensions: Sequence[str], *extra_columns: Column | str
) -> DataFrame:
    """Return the latest period for each combination of entity, name and ``extra_columns``."""
    entities = explode_variants(
        {
            "dimension": dimension,
            "entity_id": entity_id(dimension),
            "spelling": entity_name(dimension),
        }
        for dimension in dimensions
    )
    grouped = cells.select("*", entities).groupBy(
        *ENTITY_KEY, "spelling", *extra_columns
    )
    return grouped.agg(F.max("period").alias("until"))
