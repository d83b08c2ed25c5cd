"""Entry points that run well-level estimates and analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.warehouse.models import Models
from wellbook.plans.wells import sketches
from wellbook.plans.wells.decline import fit_decline
from wellbook.plans.wells.nowcast import run_nowcast
from wellbook.plans.wells.turnover import count_well_movements
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import make_scratch_path
from wellbook.storage.table import Table


def approx_producing_wells(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write monthly well sketches, and estimate distinct producing wells per year and overall.

    Monthly distinct counts are not additive, but sketches can be merged over any date range without
    rescanning the fact table. The standard error is 0.8%.
    """
    tables = Tables(spark, data_dir)
    fact = Models(tables, settings).fact
    sketches_df = sketches.build_monthly_well_sketches(fact, tables["company_groups"])
    stored_df = Table(
        spark, out_dir or make_scratch_path(spark, "well-sketches")
    ).replace(sketches_df)
    return sketches.estimate_distinct_wells(stored_df)


def approx_well_rate_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily rate quantiles across producing wells for each entity and month.

    A few high-rate wells can skew the mean. The 10th, 50th and 90th percentiles have a relative
    rank error of at most 0.1%.
    """
    tables = Tables(spark, data_dir)
    return sketches.estimate_rate_quantiles(
        Models(tables, settings).fact, tables["company_groups"]
    )


def well_decline_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an exponential decline curve to each well's oil and gas production per effective day.

    Each fit requires at least six producing months. A ``monthly_retention`` below 1 indicates
    decline, and ``cutoff_rate`` is the fitted rate in the cutoff month.
    """
    return fit_decline(Models(Tables(spark, data_dir), settings).fact, settings.window)


def well_oil_nowcast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each well's oil in the cutoff month from earlier months, alongside the actual value.

    The result has one row per well with a valid oil volume in the previous month. The model and
    its evaluation report are written to ``out_dir``, which must not already exist.
    """
    fact = Models(Tables(spark, data_dir), settings).fact
    return run_nowcast(
        fact, settings.window.cutoff, out_dir or make_scratch_path(spark, "nowcast")
    )


def well_turnover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each entity's monthly change in well count and daily rate by movement type.

    Rows are keyed by fluid, entity, month and movement. Additions minus removals equal the net
    change in producing wells, which separates growth from drilling and growth from acquisitions.
    """
    tables = Tables(spark, data_dir)
    fact = Models(tables, settings).fact
    declaration_count = tables["declarations"].count()
    return count_well_movements(
        fact, tables["company_groups"], settings.window, most_facts=declaration_count
    )
