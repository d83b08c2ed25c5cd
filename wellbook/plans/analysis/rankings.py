"""Company and area rankings, and the lists, searches and highlights derived from them.

Rank and share are always based on physical volume across the whole ranking group (fluid, dimension
and month). Switching to USD, filtering and searching don't affect them.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    exists,
    lit,
    when,
)

from wellbook.functions.numbers import denoised_difference, percent, sort_key
from wellbook.functions.reshape import explode_variants
from wellbook.functions.text import display_form, search_form
from wellbook.operators.ordered import with_row_number, top_n_per_group
from wellbook.operators.timeline import COMPARISON_LAGS
from wellbook.plans.analysis.modes import METRIC_COLUMN_BY_MODE, VOLUME
from wellbook.plans.warehouse import leagues
from wellbook.plans.warehouse.cells import with_well_counts
from wellbook.plans.warehouse.entities import (
    COMPANY,
    ENTITY_KEY,
    explode_by_legal_entity,
)
from wellbook.plans.warehouse.models import Models
from wellbook.plans.warehouse.panel import (
    RANKING_KEY,
    PANEL_KEY,
    with_lagged_measures,
    with_changes,
    with_basin_shares,
)
from wellbook.plans.warehouse.rollups import WELL_COUNTERS
from wellbook.storage.scratch import materialize

GROUP_LABEL = " (GRUPO)"

_RANKING_COLUMNS = """
    fluid dimension entity_id period mode comparison entity_name volume_rank volume
    producing_wells shown base_period base delta pct share_pct
""".split()


def compute_period_changes(
    lagged_panel: DataFrame,
    modes: Iterable[str] = METRIC_COLUMN_BY_MODE,
    comparisons: Iterable[str] = COMPARISON_LAGS,
) -> DataFrame:
    """Explode a panel with lagged measures by mode and comparison, adding ``delta`` and ``pct``."""
    variants = explode_variants(
        {
            "mode": mode,
            "comparison": comparison,
            "shown": col(METRIC_COLUMN_BY_MODE[mode]),
            "base_period": add_months("period", -COMPARISON_LAGS[comparison]),
            "base": col(f"{comparison}_{METRIC_COLUMN_BY_MODE[mode]}"),
        }
        for mode in modes
        for comparison in comparisons
    )
    delta = denoised_difference(col("shown"), col("base"))
    exploded_df = lagged_panel.select("*", variants)
    return exploded_df.withColumns({"delta": delta, "pct": percent(delta, col("base"))})


def build_comparison_panel(models: Models) -> DataFrame:
    """Return the panel with entity names and lagged measures for :func:`compute_period_changes`."""
    measure_cols = ["volume", "value_usd", "producing_wells", "share_pct"]
    return models.with_names(
        with_lagged_measures(
            models.panel.select(*PANEL_KEY, *measure_cols),
            *METRIC_COLUMN_BY_MODE.values(),
        )
    )


def entity_ranking(models: Models) -> DataFrame:
    """Rank entities once per ranking group, then compute MoM and YoY changes in both modes."""
    return compute_period_changes(
        models.with_ranks(build_comparison_panel(models))
    ).select(*_RANKING_COLUMNS)


def top_entities(models: Models, n: int = leagues.TOP_N) -> DataFrame:
    """Return the top ``n`` entities per ranking group, with share and YoY change in daily rate."""
    changes_df = with_changes(with_lagged_measures(models.volume_panel, "rate"), "rate")
    top_df = with_basin_shares(
        models.with_names(leagues.get_top_entities(changes_df, n)), models.basin
    )
    measure_cols = ["volume", "rate", "producing_wells", "share_pct", "yoy_rate_pct"]
    return top_df.select(
        "fluid",
        "dimension",
        "period",
        "volume_rank",
        "entity_id",
        "entity_name",
        *measure_cols,
    )


def entity_counts(panel: DataFrame) -> DataFrame:
    """Count producing, idle (reported without production) and absent entities per ranking group."""
    is_absent = col("is_absent")
    is_producing = col("volume") > 0
    return panel.groupBy("fluid", "dimension", "period").agg(
        count("*").alias("entity_count"),
        count_if(~is_absent).alias("reported_count"),
        count_if(is_producing).alias("producing_count"),
        count_if(~is_absent & ~is_producing).alias("idle_count"),
        count_if(is_absent).alias("absent_count"),
    )


def largest_movers(ranking: DataFrame) -> DataFrame:
    """Return the entity with the largest absolute change per ranking group, mode and comparison."""
    group_keys = ["fluid", "dimension", "period", "mode", "comparison"]
    order = [sort_key(F.abs("delta")).desc(), "volume_rank"]
    movers = top_n_per_group(
        ranking.filter(col("delta").isNotNull()), group_keys, order
    )
    measure_cols = ["volume_rank", "shown", "base", "delta", "pct"]
    return movers.select(*group_keys, "entity_id", "entity_name", *measure_cols)


def categorize_entities(models: Models) -> DataFrame:
    """List growing, declining, no_base, producing and inactive entities, comparing volume YoY.

    Growth is ordered by volume delta for companies and by percentage change for areas.
    """
    names = models.names.withColumn("sort_name", search_form(col("entity_name")))
    panel = with_basin_shares(models.volume_panel, models.basin)
    panel = with_lagged_measures(
        panel.select(*PANEL_KEY, "volume", "producing_wells", "share_pct"), "volume"
    )
    ranking = compute_period_changes(
        models.with_ranks(panel.join(names, ENTITY_KEY)), [VOLUME], ["yoy"]
    )

    delta, volume = col("delta"), col("volume")
    growth = sort_key(when(col("dimension") == COMPANY, delta).otherwise(col("pct")))
    # Per category: (membership predicate, descending numeric sort key, ascending text sort key).
    categories = {
        "growing": (delta > 0, growth, None),
        "declining": (delta < 0, growth, None),
        "no_base": (col("base").isNull(), None, None),
        "producing": (volume > 0, col("producing_wells"), None),
        "inactive": (volume == 0, None, col("sort_name")),
    }
    variants = explode_variants(
        {
            "list_name": name,
            "is_member": predicate,
            "by_number": numeric_key,
            "by_text": text_key,
        }
        for name, (predicate, numeric_key, text_key) in categories.items()
    )
    output_cols = (
        "entity_name volume_rank producing_wells volume delta pct share_pct".split()
    )
    categorized_df = ranking.select(*PANEL_KEY, *output_cols, variants).filter(
        "is_member"
    )
    order = [desc_nulls_last("by_number"), "by_text", "volume_rank"]
    numbered_df = with_row_number(
        categorized_df,
        [*RANKING_KEY, "list_name"],
        order,
        "position",
        models.league_size,
    )
    return numbered_df.select(
        "list_name",
        "fluid",
        "dimension",
        "period",
        "entity_id",
        "position",
        *output_cols,
    )


def search_names(
    names: DataFrame, company_groups: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Match each term to the entities whose name or ID contains it, ignoring case and accents."""
    group_ids = company_groups.select(
        col("operator_group_id").alias("entity_id"), lit(GROUP_LABEL).alias("label")
    )
    is_company = col("dimension") == COMPANY
    name = col("entity_name")
    display_name = when(
        is_company, concat_ws("", display_form(name), "label")
    ).otherwise(name)
    normalized_df = (
        names.join(group_ids.distinct(), "entity_id", "left")
        .withColumn("display_name", display_name)
        .select(
            *ENTITY_KEY,
            "display_name",
            search_form(col("display_name")).alias("shown"),
            search_form(name).alias("name"),
            search_form(col("entity_id")).alias("id"),
        )
    )
    search_terms = explode_variants(
        {"term": term, "sought": search_form(term.strip())} for term in terms
    )
    search_fields = when(is_company, array("shown", "name", "id")).otherwise(
        array(concat_ws(" ", "name", "id"))
    )
    is_match = exists(search_fields, lambda field: field.contains(col("sought")))
    return (
        normalized_df.select("*", search_terms)
        .filter(is_match)
        .select("term", *ENTITY_KEY, "display_name")
    )


def entity_search(models: Models, terms: Sequence[str]) -> DataFrame:
    """Search entities by name or ID and return their volume, rank and share in the cutoff month."""
    latest_df = models.volume_panel.filter(
        col("period") == models.settings.window.cutoff
    )
    latest_df = with_basin_shares(latest_df, models.basin).select(
        *PANEL_KEY, "volume", "share_pct"
    )
    matches = search_names(models.names, models.tables["company_groups"], terms)
    output_cols = ["display_name", "volume", "volume_rank", "share_pct"]
    ranked_matches = models.with_ranks(latest_df).join(matches, ENTITY_KEY)
    return ranked_matches.select(
        "term", "fluid", "dimension", "entity_id", *output_cols
    )


def leader_series(models: Models, n: int = 3, months: int = 36) -> DataFrame:
    """Return the trailing history of each month's top ``n`` entities."""
    ranked_df = materialize(
        models.with_ranks(models.panel.select(*PANEL_KEY, "volume", "value_usd"))
    )
    series_keys = ["fluid", *ENTITY_KEY]
    leaders = ranked_df.filter(col("volume_rank") <= n).select(
        *series_keys,
        col("period").alias("selected_period"),
        col("volume_rank").alias("leader_rank"),
    )
    # Small enough to broadcast: ``n`` rows per fluid, dimension and month.
    history = ranked_df.join(broadcast(models.with_names(leaders)), series_keys)
    start_period = add_months("selected_period", 1 - months)
    return history.filter(
        col("period").between(start_period, col("selected_period"))
    ).select(
        "fluid",
        "dimension",
        "selected_period",
        "leader_rank",
        "period",
        "entity_id",
        "entity_name",
        "volume",
        "value_usd",
        "volume_rank",
    )


def monthly_leaderboard(cells: DataFrame) -> DataFrame:
    """Number monthly totals of legal companies, and of areas, by month and then oil, descending."""
    well_counts_df = with_well_counts(
        explode_by_legal_entity(cells), ENTITY_KEY, **WELL_COUNTERS
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("oil_m3", *WELL_COUNTERS, "effective_days")
    ]
    monthly_totals = well_counts_df.groupBy("dimension", "period", "entity_id").agg(
        *sum_exprs
    )
    order = [
        desc("period"),
        sort_key(col("oil_m3")).desc_nulls_last(),
        asc_nulls_last("entity_id"),
    ]
    numbered_df = with_row_number(monthly_totals, ["dimension"], order, "position")
    return numbered_df.select("dimension", "position", *monthly_totals.columns[1:])
