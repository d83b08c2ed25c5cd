"""Comparison of two snapshots of the well-month fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    month,
    year,
)

from wellbook.errors import require
from wellbook.fluids import FLUIDS
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.functions.rules import any_of, first_matching_label
from wellbook.operators.components import connected_components
from wellbook.operators.diff import keyed_diff
from wellbook.operators.joins import prepend_literal_columns, lookup, union_by_name
from wellbook.plans.warehouse.entities import (
    SUB_BASIN_DIMENSIONS,
    MISSING_ID,
    fill_missing_id,
    explode_by_legal_entity,
)
from wellbook.plans.warehouse.facts import FACT_KEY, MEASURES
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table

STORED_VALUE_COLUMNS = ["period", *MEASURES, "company_id", "area_id"]

_VOLUME_COLUMNS = [fluid.native_column for fluid in FLUIDS]
_MERGE_ACTIONS = {"added": "insert", "removed": "delete", "modified": "update"}


def get_corrected_keys(corrections: DataFrame) -> DataFrame:
    """Return the distinct well-month keys with a reviewed correction, flagged ``is_explained``."""
    return corrections.select(
        "well_id",
        year("periodo").cast("bigint").alias("year"),
        month("periodo").cast("bigint").alias("month"),
        lit(True).alias("is_explained"),
    ).distinct()


def snapshot_diff(
    before: DataFrame, after: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Count well-months by type of volume change, and how many are explained by a correction."""
    corrected_keys = get_corrected_keys(corrections)
    diff = keyed_diff(before, after, FACT_KEY, _VOLUME_COLUMNS).join(
        corrected_keys, FACT_KEY, "left"
    )
    return diff.groupBy("year", "month", "classification").agg(
        count("*").alias("row_count"), count("is_explained").alias("explained_rows")
    )


def dimension_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aggregate well-months whose company or area was restated, by period and old and new IDs."""
    ids = {
        f"{side}_{dim}_id": fill_missing_id(f"{side}.{dim}_id")
        for dim in SUB_BASIN_DIMENSIONS
        for side in ("old", "new")
    }
    is_restated = any_of(
        ids[f"old_{dim}_id"] != ids[f"new_{dim}_id"] for dim in SUB_BASIN_DIMENSIONS
    )
    is_revised = any_of(
        col(f"old.{name}") != col(f"new.{name}") for name in _VOLUME_COLUMNS
    )
    new_volumes = {fluid: col(f"new.{fluid.native_column}") for fluid in FLUIDS}
    restated = (
        before.alias("old").join(after.alias("new"), FACT_KEY).filter(is_restated)
    )
    return restated.groupBy(col("new.period").alias("period"), *alias_columns(ids)).agg(
        count("*").alias("well_months"),
        *[
            f.to_volume(zero_if_null(F.sum(new_volumes[f]))).alias(f"{f.name}_volume")
            for f in FLUIDS
        ],
        *[
            count_if(new_volumes[f] > 0).alias(f"{f.name}_positive_wells")
            for f in FLUIDS
        ],
        count_if(is_revised).alias("changed_volumes"),
    )


def cluster_linked_areas(transitions: DataFrame) -> DataFrame:
    """Group areas into families: the connected components of areas linked by restated wells."""
    old = col("old_area_id")
    new = col("new_area_id")
    is_edge = (old != new) & ~old.isin(MISSING_ID, "") & ~new.isin(MISSING_ID, "")
    endpoints = [least(old, new).alias("low"), greatest(old, new).alias("high")]
    edges = materialize(transitions.filter(is_edge).select(*endpoints).distinct())

    components = connected_components(edges, "low", "high").toDF("area_id", "family_id")
    sizes = materialize(
        components.groupBy("family_id").agg(count("*").alias("family_size"))
    )
    areas = edges.select(explode(array("low", "high")).alias("area_id"))
    degrees = areas.groupBy("area_id").agg(count("*").alias("linked_areas"))
    enriched = lookup(components, sizes, ["family_id"]).join(degrees, "area_id")
    return enriched.select("area_id", "family_id", "family_size", "linked_areas")


def orphan_keys(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Summarize the company and area IDs that appear in only one of the two fact snapshots.

    Each dimension contains exactly the IDs in its fact table, so these IDs would have no matching
    dimension row if facts and dimensions came from different snapshots.
    """
    combined = union_by_name(
        [
            prepend_literal_columns(current, fact_snapshot="current"),
            prepend_literal_columns(prior, fact_snapshot="prior"),
        ]
    )
    entity_rows = explode_by_legal_entity(combined).dropna(subset="entity_id")
    usage = entity_rows.groupBy("fact_snapshot", "dimension", "entity_id").agg(
        count("*").alias("fact_rows"),
        count_distinct("well_id").alias("well_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    snapshot_count = count("*").over(Window.partitionBy("entity_id", "dimension"))
    return (
        usage.withColumn("snapshots", snapshot_count)
        .filter("snapshots = 1")
        .drop("snapshots")
    )


def build_change_log(stored: DataFrame, target: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``stored`` into ``target``."""
    actions = {
        action: col("classification") == name for name, action in _MERGE_ACTIONS.items()
    }
    changes = keyed_diff(stored, target, FACT_KEY, STORED_VALUE_COLUMNS).select(
        *FACT_KEY,
        first_matching_label(actions).alias("action"),
        coalesce("after", "before").alias("row"),
    )
    return changes.dropna(subset="action").select(*FACT_KEY, "action", "row.*")


def merge_snapshot(table: Table, fact: DataFrame) -> DataFrame:
    """Merge ``fact`` into ``table``, writing only changed rows, and return the change log."""
    target = materialize(fact.select(*FACT_KEY, *STORED_VALUE_COLUMNS))
    changes = materialize(build_change_log(table.read(), target))

    def verify(merged: DataFrame) -> None:
        mismatch_count = build_change_log(merged, target).count()
        require(
            mismatch_count == 0,
            f"{mismatch_count} well-months would still differ after the merge",
        )

    table.upsert(changes, delete_where=col("action") == "delete", verify=verify)
    return changes
