"""Entry points that run the warehouse models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.warehouse import facts, leagues, panel, prices, rollups, valuation
from wellbook.plans.warehouse.build import build_warehouse, summarize_models
from wellbook.plans.warehouse.entities import SUB_BASIN_DIMENSIONS, COMPANY
from wellbook.plans.warehouse.models import Models
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import materialize, make_scratch_path
from wellbook.storage.table import Table


def well_month_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one in-scope declaration per well and accepted month, with amendments resolved.

    All other models derive from this table. Non-finite measures become null, while negative values
    are retained so that data quality checks can detect them.
    """
    table = Table(spark, out_dir or make_scratch_path(spark, "fact"))
    return facts.write_fact(Models(Tables(spark, data_dir), settings).fact, table)


def company_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate production, well counts and effective days by legal company and month.

    Only months with fact rows are included. Ids are used as declared, without mapping to company
    groups, and null is treated as its own id.
    """
    return rollups.build_company_month(
        Models(Tables(spark, data_dir), settings, [COMPANY]).legal_cells
    )


def area_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate production, well counts and company counts by concession area and month.

    Only months with fact rows are included. Ids are used as declared; null is its own id.
    """
    return rollups.area_month(Models(Tables(spark, data_dir), settings).legal_cells)


def dim_company(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each legal company with its current name, well count and active date range.

    A well transferred between companies is counted for each of them.
    """
    return rollups.dim_company(Models(Tables(spark, data_dir), settings).fact)


def dim_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each concession area with its current name, well and company counts and date range.

    Wells and companies are counted over all accepted months, whether they produced or not.
    """
    return rollups.dim_area(Models(Tables(spark, data_dir), settings).fact)


def headline_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest accepted month's oil rate per calendar day and per effective well day.

    The first measures basin output; the second measures well productivity while on stream.
    The result has one row, or none if the fact table is empty.
    """
    return rollups.headline_rate(Models(Tables(spark, data_dir), settings).fact)


def price_validity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each loaded benchmark quote with validity, ambiguity and provenance flags.

    No quotes are dropped. Valuation only uses valid quotes that are unique per product and month.
    """
    flagged_df = prices.flag_prices(
        Tables(spark, data_dir)["reference_prices"], settings
    )
    return flagged_df.select(*prices.VALIDITY_COLUMNS)


def well_valuation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value each well-month's oil and gas at that month's price, without imputing missing prices.

    All fact rows are preserved. When a fluid's USD value is null, its status gives the reason.
    """
    models = Models(Tables(spark, data_dir), settings)
    return valuation.well_valuation(models.fact, models.quotes)


def valuation_entity_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly USD value by basin, legal company and area, with changes and YTD totals.

    Unlike the dashboard mart, this has separate columns for each fluid, uses legal ids instead of
    company groups, and only includes months with fact rows.
    """
    return valuation.compute_entity_valuation(well_valuation(spark, data_dir, settings))


def valuation_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly valued and unvalued well counts and volumes, with reasons for missing values.

    Rows are keyed by fluid, month and valuation status.
    """
    return valuation.valuation_coverage(well_valuation(spark, data_dir, settings))


def entity_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every reporting entity with its current name and constituent legal companies.

    Entities are the basin, the areas, and the companies or the groups they belonged to at the time.
    The current name applies to an entity's full history, so a rename doesn't split a chart series.
    """
    return Models(Tables(spark, data_dir), settings).directory


def entity_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank entities per fluid and month, distinguishing zero, absent and unknown values.

    The panel is dense: a month that an entity didn't report has volume 0 and ``is_absent``. Volumes
    are in bbl or million m3.
    """
    models = Models(Tables(spark, data_dir), settings, named=False)
    return models.with_ranks(models.panel.select(*panel.PANEL_COLUMNS))


def calendar_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute month-over-month and year-over-year changes in each entity's volume and daily rate.

    The result has one row per panel row. Months differ in length, so the change in rate is the
    more comparable measure of growth.
    """
    return panel.calendar_comparison(
        Models(Tables(spark, data_dir), settings, named=False).panel
    )


def ytd_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each entity's year-to-date volume and USD value with the same prior-year period.

    The result has one row per panel row. A null monthly value makes the USD total null for the
    rest of that year.
    """
    return panel.ytd_growth(
        Models(Tables(spark, data_dir), settings, named=False).panel
    )


def top_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly share of the top five companies and areas, and its year-over-year change.

    Rows are keyed by fluid, dimension and month. The prior-year share uses that year's top five.
    """
    models = Models(
        Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS, named=False
    )
    return leagues.compute_concentration(
        leagues.get_top_entities(models.volume_panel), models.basin
    )


def contribution_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each month's year-over-year rate change into five contributors and a remainder.

    The rows for a fluid, dimension and month are the steps of a waterfall chart and sum to the
    basin's change. If no entity has a prior-year baseline, only a null remainder is returned.
    """
    models = Models(Tables(spark, data_dir), settings, SUB_BASIN_DIMENSIONS)
    comparison_df = panel.with_changes(
        panel.with_lagged_measures(models.volume_panel, "rate"), "rate"
    )
    changes_df = materialize(comparison_df.select(*panel.PANEL_KEY, "yoy_rate_delta"))
    return leagues.contribution_bridge(changes_df, models.names)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and test every warehouse model, and return their row counts and control totals.

    The models and ``test_results`` are overwritten under ``out_dir``. The commit metadata of
    ``test_results`` records whether the build is accepted.
    """
    output_dir = out_dir or make_scratch_path(spark, "warehouse")
    return summarize_models(
        build_warehouse(Tables(spark, data_dir), settings, output_dir).models
    )


def warehouse_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and test every warehouse model, and return the result of each test.

    Rows are keyed by model and rule. A build is accepted if no test has the status 'fail'.
    """
    output_dir = out_dir or make_scratch_path(spark, "warehouse")
    return build_warehouse(Tables(spark, data_dir), settings, output_dir).tests
