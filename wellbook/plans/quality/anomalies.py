"""Reports of anomalous declarations, prices and facts for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    struct,
    when,
)

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import in_window
from wellbook.functions.numbers import finite_or_null, is_finite
from wellbook.functions.reshape import explode_variants
from wellbook.functions.rules import is_not_true, first_matching_label, holds
from wellbook.operators.checks import find_duplicate_keys
from wellbook.operators.joins import lookup, union_by_name
from wellbook.plans.warehouse.entities import explode_by_legal_entity
from wellbook.plans.warehouse.prices import (
    provenance_requirements,
    validity_requirements,
)
from wellbook.settings import MonthWindow, Settings
from wellbook.sources.schemas import in_scope, is_amendment
from wellbook.storage.scratch import materialize


def find_invalid_volumes(declarations: DataFrame, settings: Settings) -> DataFrame:
    """Return each missing, non-finite or negative volume with its action under both load policies.

    The history policy preserves out-of-scope negatives; the strict policy does so only if they are
    also within the round-off tolerance. Any other invalid volume blocks the load.
    """
    value = col("value")
    volumes = declarations.select(
        "row_id",
        col("idpozo").alias("well_id"),
        "anio",
        "mes",
        holds(in_scope(settings.scope)).alias("in_scope"),
        explode_variants(
            {"field": fluid.source_field, "value": col(fluid.source_field)}
            for fluid in FLUIDS
        ),
    )
    problems = {
        "missing": value.isNull(),
        "not_finite": ~is_finite(value),
        "negative": value < 0,
    }
    is_out_of_scope_negative = (col("problem") == "negative") & ~col("in_scope")
    is_roundoff = is_out_of_scope_negative & (
        value >= -settings.gates.negative_roundoff
    )
    invalid_volumes = volumes.withColumn(
        "problem", first_matching_label(problems)
    ).dropna(subset="problem")
    return invalid_volumes.select(
        "row_id",
        "field",
        "well_id",
        "anio",
        "mes",
        "problem",
        finite_or_null(value).alias("raw_value"),
        "in_scope",
        first_matching_label(
            {"preserve": is_out_of_scope_negative}, otherwise="block"
        ).alias("history_action"),
        first_matching_label({"preserve": is_roundoff}, otherwise="block").alias(
            "strict_action"
        ),
    ).distinct()


def count_price_violations(prices: DataFrame, settings: Settings) -> DataFrame:
    """Count, per product and month, the quotes that fail each validity or provenance rule."""
    requirements = validity_requirements() | provenance_requirements(settings)
    failed_requirements = array(
        *[when(is_not_true(is_met), name) for name, is_met in requirements.items()]
    )
    violations = prices.select(
        "product",
        col("periodo").alias("period"),
        explode(array_compact(failed_requirements)).alias("requirement"),
    )
    return violations.groupBy(*violations.columns).agg(
        count("*").alias("failing_quotes")
    )


def duplicate_keys(declarations: DataFrame) -> DataFrame:
    """Return duplicated well-months, distinguishing replayed rows from distinct versions.

    The first shuffle carries only keys. The expensive distinct counts run only on duplicate keys.
    """
    key = struct(col("idpozo").alias("well_id"), "anio", "mes")
    keyed = declarations.withColumn("key", key)
    duplicated_keys = materialize(find_duplicate_keys(keyed, ["key"]).select("key"))
    duplicate_rows = lookup(keyed, duplicated_keys, ["key"], "left_semi")
    counts = duplicate_rows.groupBy("key").agg(
        count("*").alias("row_count"),
        (count("*") - 1).alias("excess_rows"),
        count_distinct("row_id").alias("version_count"),
        count_distinct(when(is_amendment(), col("row_id"))).alias("amended_versions"),
        count_distinct("load_id").alias("load_count"),
        F.max("_sdc_batched_at").alias("last_batched_at"),
    )
    return counts.select("key.*", *counts.columns[1:])


def find_name_conflicts(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return companies and areas with multiple names in a month; renames across months are allowed."""
    group_columns = [*within, "dimension", "entity_id", "period"]
    name_counts = (
        explode_by_legal_entity(fact, ["id", "name"])
        .groupBy(*group_columns, "entity_name")
        .count()
    )
    name_stats = name_counts.groupBy(*group_columns).agg(
        count("entity_name").alias("name_count"),
        F.sum("count").alias("row_count"),
        F.min("entity_name").alias("smallest_name"),
        F.max("entity_name").alias("largest_name"),
    )
    return name_stats.filter(col("name_count") > 1)


def missing_periods(
    fact: DataFrame, manifests: DataFrame, window: MonthWindow
) -> DataFrame:
    """Return accepted months for which a feed has no facts, which a zero-filled panel would hide.

    ``fact`` must include the ``load_id`` of each declaration kept by deduplication.
    """
    covered = fact.select("load_id", "period").distinct().join(manifests, "load_id")
    expected = manifests.select("feed_id", explode("accepted_periods").alias("period"))
    months = union_by_name(
        [
            covered.select("feed_id", "period", col("period").alias("covered")),
            expected.filter(in_window(col("period"), window)),
        ]
    )
    feed_window = Window.partitionBy("feed_id").orderBy("period")
    preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = feed_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        months.groupBy("feed_id", "period")
        .agg(F.max("covered").alias("covered"))
        .withColumn("last_covered_period", F.max("covered").over(preceding_window))
        .withColumn("next_covered_period", F.min("covered").over(following_window))
        .filter(col("covered").isNull())
        .drop("covered")
    )
