"""Detect wells that changed scope between snapshots, the changes that corrections document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import in_window
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.functions.rules import any_of, holds
from wellbook.operators.ordered import top_n_per_group
from wellbook.plans.audit.snapshots import get_corrected_keys
from wellbook.plans.warehouse import facts
from wellbook.plans.warehouse.facts import FACT_KEY
from wellbook.settings import Settings
from wellbook.sources.schemas import in_scope

_CLASSIFICATION_COLUMNS = ["formacion", "tipo_de_recurso"]


def find_reclassified_wells(
    before: DataFrame, after: DataFrame, corrections: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate well-months that are in scope in one snapshot and fully out of scope in the other.

    Well-months missing from either snapshot, such as late filings or dropped rows, are excluded.
    """
    joined = _prepare_diff_side(before, settings, "old").join(
        _prepare_diff_side(after, settings, "new"), FACT_KEY
    )
    old, new = col("old"), col("new")
    in_scope_row = when(new.is_inside, new).otherwise(old)
    out_of_scope_row = when(new.is_inside, old).otherwise(new)
    group_columns = {
        "direction": when(new.is_inside, "entered").otherwise("left"),
        "outside_formation": out_of_scope_row.formacion,
        "outside_resource_type": out_of_scope_row.tipo_de_recurso,
    }
    metrics = {"well_months": count("*")}
    for fluid in FLUIDS:
        delta = when(new.is_inside, 1).otherwise(-1) * in_scope_row[fluid.native_column]
        metrics[f"{fluid.name}_delta_{fluid.volume_unit}"] = fluid.to_volume(
            zero_if_null(F.sum(delta))
        )
    is_revised = any_of(
        old[fluid.native_column] != new[fluid.native_column] for fluid in FLUIDS
    )
    metrics["changed_volumes"] = count_if(is_revised)
    metrics["explained_months"] = count("is_explained")
    return (
        joined.filter(old.is_inside != new.is_inside)
        .join(get_corrected_keys(corrections), FACT_KEY, "left")
        .groupBy("well_id", "year", *alias_columns(group_columns))
        .agg(*alias_columns(metrics))
    )


def standing(declarations: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate declarations by well-month, preferring in-scope rows (``is_inside``).

    Ties are broken by precedence. In-scope rows outside the reporting window are dropped.
    """
    staged = facts.stage_declarations(
        declarations, scope=None, keep=_CLASSIFICATION_COLUMNS
    )
    staged = staged.withColumn("is_inside", holds(in_scope(settings.scope)))
    order_by = [
        column.desc() for column in (col("is_inside"), *facts.precedence_columns())
    ]
    is_included = ~col("is_inside") | in_window(col("period"), settings.window)
    return top_n_per_group(staged, FACT_KEY, order_by).filter(is_included)


def _prepare_diff_side(
    declarations: DataFrame, settings: Settings, alias: str
) -> DataFrame:
    value_struct = struct(
        "is_inside",
        *_CLASSIFICATION_COLUMNS,
        *[fluid.native_column for fluid in FLUIDS],
    )
    return standing(declarations, settings).select(*FACT_KEY, value_struct.alias(alias))
