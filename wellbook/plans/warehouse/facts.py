"""Stage and deduplicate raw declarations into a fact table with one row per well and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    timestamp_seconds,
    trunc,
    year,
)

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import days_in_month, in_window, month_start
from wellbook.functions.hashing import surrogate_key
from wellbook.functions.numbers import finite_or_null
from wellbook.functions.reshape import explode_variants
from wellbook.functions.rules import all_of
from wellbook.operators.ordered import top_n_per_group
from wellbook.settings import MonthWindow, Scope
from wellbook.sources.schemas import SOURCE_KEY, in_scope, is_amendment
from wellbook.storage.table import Table, cluster_by_columns

FACT_KEY = ["well_id", "year", "month"]
FACT_COLUMNS = """
    well_month_id well_id year month period days_in_month oil_m3 gas_km3 water_m3 effective_days
    company_id company_name area_id area_name data_date batched_at row_id
""".split()

# Mappings from fact column to source field.
_MEASURE_SOURCE_FIELDS = {
    "oil_m3": "prod_pet",
    "gas_km3": "prod_gas",
    "water_m3": "prod_agua",
    "effective_days": "tef",
}
_ATTRIBUTE_SOURCE_FIELDS = {
    "well_id": "idpozo",
    "year": "anio",
    "month": "mes",
    "company_id": "idempresa",
    "company_name": "empresa",
    "area_id": "idareapermisoconcesion",
    "area_name": "areapermisoconcesion",
    "data_date": "fecha_data",
    "batched_at": "_sdc_batched_at",
    "extracted_at": "_sdc_extracted_at",
    "row_id": "row_id",
}
MEASURES = list(_MEASURE_SOURCE_FIELDS)

# All source fields that staging reads from a declaration.
_FILTER_FIELDS = ["periodo", "rectificado", "formacion", "tipo_de_recurso"]
STAGED_FIELDS = [
    *_ATTRIBUTE_SOURCE_FIELDS.values(),
    *_MEASURE_SOURCE_FIELDS.values(),
    *_FILTER_FIELDS,
]


def get_required_source_fields(columns: Sequence[str]) -> list[str]:
    """Return the source fields that staging needs when only the given ``columns`` are used."""
    unused_fields = {
        field
        for name, field in (_ATTRIBUTE_SOURCE_FIELDS | _MEASURE_SOURCE_FIELDS).items()
        if name not in columns
    }
    return [
        field
        for field in STAGED_FIELDS
        if field in SOURCE_KEY or field not in unused_fields
    ]


def period_matches_key() -> Column:
    """Check whether a fact row's period matches its declared year and month."""
    return (year("period") == col("year")) & (month("period") == col("month"))


def stage_declarations(
    declarations: DataFrame, scope: Scope | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to in-scope declarations with a non-null key, and map them to the fact's column names.

    The scope filter runs before deduplication, so an out-of-scope amendment never supersedes an
    original. Without a ``scope``, all declarations with a non-null key are kept.
    """
    has_key = all_of(col(field).isNotNull() for field in SOURCE_KEY)
    period = coalesce(trunc("periodo", "month"), month_start(col("anio"), col("mes")))
    return declarations.filter(in_scope(scope) & has_key if scope else has_key).select(
        *keep,
        *[col(field).alias(name) for name, field in _ATTRIBUTE_SOURCE_FIELDS.items()],
        *[
            finite_or_null(col(field)).alias(name)
            for name, field in _MEASURE_SOURCE_FIELDS.items()
        ],
        period.alias("period"),
        is_amendment().alias("is_amended"),
    )


def precedence_columns() -> list[Column]:
    """Return the sort columns for deduplicating a well-month; higher values take precedence.

    An amendment supersedes even a newer original. Null load timestamps default to the Unix epoch.
    """
    epoch = timestamp_seconds(lit(0))
    return [
        col("is_amended"),
        coalesce("batched_at", epoch),
        coalesce("extracted_at", epoch),
        col("row_id"),
    ]


def winners(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the highest-precedence declaration per well-month and ``within`` columns."""
    return top_n_per_group(
        staged, [*FACT_KEY, *within], [column.desc() for column in precedence_columns()]
    )


def well_month_fact(
    staged: DataFrame, window: MonthWindow, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate declarations to resolve amendments, then keep the periods inside ``window``."""
    accepted = winners(staged, within).filter(in_window(col("period"), window))
    return accepted.withColumns(
        {
            "well_month_id": surrogate_key(*FACT_KEY),
            "days_in_month": days_in_month("period"),
        }
    )


def unpivot_fluids(fact: DataFrame) -> DataFrame:
    """Unpivot each fact row into one row per ``fluid``, with its declared volume as ``native``."""
    fluids = explode_variants(
        {"fluid": fluid.name, "native": col(fluid.native_column)} for fluid in FLUIDS
    )
    return fact.select("*", fluids)


def write_fact(fact: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``table`` with the fact, clustered by company and well, and return the stored rows."""
    return table.replace(
        cluster_by_columns(fact.select(*keep, *FACT_COLUMNS), "company_id", *FACT_KEY)
    )
