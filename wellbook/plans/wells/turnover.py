"""Break down each entity's monthly change in producing wells and daily rate by well movement.

A well's movement depends only on its own history, whose size is bounded by the calendar. The facts
are therefore shuffled once, by well, before being exploded by fluid and entity, and only the partial
aggregates per movement are shuffled again. Spark would size partitions by the narrow shuffled rows
rather than the exploded ones, so the partition count is derived from the fact row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    equal_null,
    lag,
    struct,
)

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import days_in_month, month_index
from wellbook.functions.reshape import by_fluid, alias_columns, explode_variants
from wellbook.functions.rules import first_matching_label
from wellbook.plans.warehouse.entities import (
    ENTITY_KEY,
    explode_by_entity,
    with_company_groups,
)
from wellbook.plans.warehouse.facts import unpivot_fluids
from wellbook.plans.warehouse.panel import PANEL_KEY
from wellbook.settings import MonthWindow

_FACTS_PER_TASK = 250_000


def count_well_movements(
    fact_df: DataFrame,
    groups_df: DataFrame,
    window: MonthWindow,
    most_facts: int | None = None,
) -> DataFrame:
    """Count wells per ``movement`` and sum their daily rates for the current and previous month.

    A well that produces for an entity in both months is *continuing*. One that produces only in the
    current month has *moved in* from another entity, *resumed* after a pause, or is *first seen*.
    One that produced only in the previous month has *moved out*, is *idle*, or is *unreported*.
    The window's first month is excluded because it has no previous month.

    Pass ``most_facts``, an upper bound on the fact row count, to avoid running a count.
    """
    fact_count = fact_df.count() if most_facts is None else most_facts
    num_partitions = max(
        fact_df.sparkSession.sparkContext.defaultParallelism,
        -(-fact_count // _FACTS_PER_TASK),
    )
    producing_df = _explode_producing_facts(
        with_company_groups(fact_df, groups_df).repartition(num_partitions, "well_id")
    )
    entity_window = Window.partitionBy("well_id", "fluid", *ENTITY_KEY).orderBy(
        "month_index"
    )
    arrival_rules = {
        "continuing": count("*").over(entity_window.rangeBetween(-1, -1)) > 0,
        "moved_in": col("well.produced_last"),
        "resumed": col("well.produced_ever"),
    }
    departure_rules = {
        "continuing": count("*").over(entity_window.rangeBetween(1, 1)) > 0,
        "moved_out": col("well.produces_next"),
        "idle": col("well.reports_next"),
    }
    labelled_df = producing_df.withColumns(
        {
            "arrival": first_matching_label(arrival_rules, otherwise="first_seen"),
            "departure": first_matching_label(departure_rules, otherwise="unreported"),
            # Count each well once per panel row, although all of its facts add to the rate.
            "counts": ~equal_null(lag("period").over(entity_window), "period"),
        }
    )
    # Emit each producing month twice: as its own period's rate and the next period's previous rate.
    rate = col("volume") / days_in_month("period")
    has_left = col("departure") != "continuing"
    metrics = ["wells", "rate", "previous_rate"]
    is_counted = col("counts")
    variants = [
        (col("period"), col("arrival"), is_counted.cast("int"), rate, 0.0),
        (
            add_months("period", 1),
            col("departure"),
            (is_counted & has_left).cast("int"),
            0.0,
            rate,
        ),
    ]
    exploded = explode_variants(
        dict(zip(["period", "movement", *metrics], variant)) for variant in variants
    )
    return (
        labelled_df.select("fluid", *ENTITY_KEY, exploded)
        .filter((col("period") > window.start) & (col("period") <= window.cutoff))
        .groupBy(*PANEL_KEY, "movement")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def _explode_producing_facts(grouped_fact_df: DataFrame) -> DataFrame:
    """Explode each positive ``volume`` by panel row and add a ``well`` struct of activity flags."""
    indexed_df = grouped_fact_df.withColumn("month_index", month_index("period"))
    well_window = Window.partitionBy("well_id").orderBy("month_index")
    previous_month = well_window.rangeBetween(-1, -1)
    next_month = well_window.rangeBetween(1, 1)
    flags_by_fluid = {}
    for fluid in FLUIDS:
        is_producing = bool_or(col(fluid.native_column) > 0)
        activity_flags = {
            "produced_last": is_producing.over(previous_month),
            "produced_ever": is_producing.over(
                well_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "produces_next": is_producing.over(next_month),
            "reports_next": count("*").over(next_month) > 0,
        }
        flags_by_fluid[fluid.name] = struct(*alias_columns(activity_flags))
    exploded_df = explode_by_entity(
        unpivot_fluids(indexed_df.withColumns(flags_by_fluid)).filter(col("native") > 0)
    )
    well_flags = by_fluid(lambda fluid: col(fluid.name)).alias("well")
    volume = by_fluid(lambda fluid: fluid.to_volume(col("native"))).alias("volume")
    return exploded_df.select("well_id", "month_index", *PANEL_KEY, well_flags, volume)
