"""Entry points that run the analytical views on a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.analysis import cards, downloads, rankings, series
from wellbook.plans.analysis.series import DISPLAY_MONTHS
from wellbook.plans.warehouse.entities import BASIN, SUB_BASIN_DIMENSIONS
from wellbook.plans.warehouse.models import Models
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import make_scratch_path

SAVED_SEARCHES = (" agil ", "CAÑADON", "eq1", "(grupo)")


def top_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's top five companies and areas, with share and YoY change in rate.

    Rows are keyed by fluid, dimension, month and rank.
    """
    return rankings.top_entities(
        Models(Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS)
    )


def monthly_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly totals per legal company and area, by month and then oil volume, descending.

    Positions are numbered across a whole dimension to support pagination.
    """
    models = Models(Tables(spark, data_dir), settings, named=False)
    return rankings.monthly_leaderboard(models.legal_cells)


def entity_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the producing, idle and absent companies and areas in each month.

    Rows are keyed by fluid, dimension and month. A rise in absent entities indicates late filings
    rather than falling production.
    """
    models = Models(
        Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS, named=False
    )
    return rankings.entity_counts(models.volume_panel)


def entity_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all companies and areas each month, with MoM and YoY changes in volume and USD.

    Each panel row appears four times, once per mode and comparison. Rank and share are based on
    physical volume in all four.
    """
    return rankings.entity_ranking(
        Models(Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS)
    )


def ranking_filter_sort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sorted monthly lists of growing, declining, no_base, producing and inactive entities.

    An entity has one row, with its position, for each list it belongs to. Rank and share remain
    relative to all entities.
    """
    return rankings.categorize_entities(
        Models(Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS)
    )


def entity_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    terms: Sequence[str] = SAVED_SEARCHES,
) -> DataFrame:
    """Search companies and areas by name or ID substring, ignoring case and accents.

    There is one row per term, match and fluid, with volume, rank and share for the cutoff month.
    """
    return rankings.entity_search(
        Models(Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS), terms
    )


def largest_mover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the company and the area with the largest change in volume or USD each month.

    Rows are keyed by fluid, dimension, month, mode and comparison. Changes are compared by absolute
    value, so an entity that stopped reporting can be the largest mover.
    """
    return rankings.largest_movers(entity_ranking(spark, data_dir, settings))


def leader_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trailing history of each month's top three companies and areas.

    Each leader has one row per month for up to 36 months ending at ``selected_period``, with its
    rank in that month.
    """
    return rankings.leader_series(
        Models(Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS)
    )


def production_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each entity's last 36 months in volume and USD, with nulls for unreported months.

    A series starts at the entity's first report. Changes may use base periods that precede the
    display window.
    """
    panel = Models(Tables(spark, data_dir), settings, named=False).panel
    return series.production_series(panel, settings.window.last(DISPLAY_MONTHS))


def history_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each entity's reporting coverage over the last 12, 24 and 36 months and all history.

    A chart can use this to offer only ranges that fit and to flag partial ones. A
    ``requested_months`` of 0 means the full history.
    """
    entity_months = Models(Tables(spark, data_dir), settings, named=False).entity_months
    return series.history_coverage(entity_months, settings.window)


def production_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each entity's YTD total, YTD growth and peak month, as of every month.

    There is one point-in-time row per reported month and mode; later months never change it.
    """
    return series.production_kpis(
        Models(Tables(spark, data_dir), settings, named=False).panel
    )


def year_overlay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each entity's last three observed years into columns, by calendar month.

    There are twelve rows per fluid, entity and mode, which helps separate seasonality from growth.
    """
    return series.year_overlay(
        Models(Tables(spark, data_dir), settings, named=False).panel
    )


def kpi_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's KPI cards: rate, volume, wells, estimated value and price.

    Rows are keyed by fluid, month, mode and card kind, and cover the whole basin.
    """
    tables = Tables(spark, data_dir)
    basin_models = Models(tables, settings, [BASIN])
    return cards.kpi_metrics(
        basin_models.panel, tables["reference_prices"], settings.window
    )


def activity_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export every entity's producing well count and daily output per well as CSV.

    This separates growth in well count from growth in well productivity. One export per fluid is
    written under ``out_dir``, and the result is read back from those files.
    """
    panel = Models(Tables(spark, data_dir), settings, named=False).volume_panel
    activity = series.activity_series(panel, settings.window.last(DISPLAY_MONTHS))
    return downloads.export_activity(
        activity, out_dir or make_scratch_path(spark, "activity")
    )


def production_csv_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the basin's production series as CSV with explicit units and gas pricing assumptions.

    One export per fluid and mode is written under ``out_dir``, and the result is read back from
    those files.
    """
    basin_models = Models(Tables(spark, data_dir), settings, [BASIN])
    export_dir = out_dir or make_scratch_path(spark, "production")
    return downloads.export_production(
        basin_models, settings.window.last(DISPLAY_MONTHS), export_dir
    )


def entity_history_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export every company's and area's 36-month history, with share and YoY change, as CSV.

    All entities cover the same months, zero-filled where they didn't report. One export per fluid,
    mode and dimension is written under ``out_dir``, and the result is read back from those files.
    """
    models = Models(Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS)
    export_dir = out_dir or make_scratch_path(spark, "histories")
    return downloads.export_entity_history(
        models, settings.window.last(DISPLAY_MONTHS), export_dir
    )
