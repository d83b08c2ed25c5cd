"""Build and write every warehouse model, then run data tests on the stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wellbook.operators.checks import count_by
from wellbook.operators.joins import union_by_name
from wellbook.plans.quality.model_tests import check_models
from wellbook.plans.warehouse import dashboard, facts, prices, rollups, valuation
from wellbook.plans.warehouse.models import Models
from wellbook.session import run_in_parallel
from wellbook.settings import Settings
from wellbook.sources.tables import Tables
from wellbook.storage.table import Table

# The column whose sum is each model's control total.
CONTROL_COLUMNS = {
    "company_groups": None,
    "well_month_fact": "oil_m3",
    "company_month": "oil_m3",
    "area_month": "oil_m3",
    "dim_company": "well_count",
    "dim_area": "well_count",
    "headline_rate": "oil_m3",
    "price_validity": "price",
    "well_valuation": "oil_usd",
    "valuation_entity_month": "oil_usd",
    "dashboard_month": "value_usd",
}


@dataclass(frozen=True)
class BuildResult:
    """The stored models by name, their test results, and whether the build was accepted."""

    models: dict[str, DataFrame]
    tests: DataFrame
    accepted: bool


def build_warehouse(tables: Tables, settings: Settings, folder: str) -> BuildResult:
    """Overwrite the models under ``folder`` and write their test results alongside them.

    If a test of severity 'error' fails, the build is not accepted, but its tables are kept so that
    the failing rows can be inspected.
    """
    models = write_models(tables, settings, folder)
    results = Table(tables.spark, f"{folder}/test_results")
    tests = results.replace(
        check_models(models, settings.window).repartition(1),
        verify=_summarize_test_results,
    )
    return BuildResult(models, tests, results.receipt["verified"]["accepted"])


def write_models(
    tables: Tables, settings: Settings, folder: str
) -> dict[str, DataFrame]:
    """Write the fact table, then write all other models in parallel using the stored fact."""

    def get_table(name: str) -> Table:
        return Table(tables.spark, f"{folder}/{name}")

    fact = facts.write_fact(Models(tables, settings).fact, get_table("well_month_fact"))
    models = Models(tables, settings, fact=fact)
    flagged_prices = prices.flag_prices(tables["reference_prices"], settings)
    stored_models = {"well_month_fact": fact}

    def write_model(name: str, rows: DataFrame) -> None:
        stored_models[name] = get_table(name).replace(rows)

    def write_dashboard_mart() -> None:
        mart = dashboard.dashboard_month(models)
        stored_models["dashboard_month"] = dashboard.write_mart(
            mart, get_table("dashboard_month")
        )

    def write_valuations() -> None:
        write_model("well_valuation", valuation.well_valuation(fact, models.quotes))
        write_model(
            "valuation_entity_month",
            valuation.compute_entity_valuation(stored_models["well_valuation"]),
        )

    def write_rollups() -> None:
        write_model("company_month", rollups.build_company_month(models.legal_cells))
        write_model("area_month", rollups.area_month(models.legal_cells))

    run_in_parallel(
        tables.spark,
        write_dashboard_mart,
        write_valuations,
        write_rollups,
        lambda: write_model("company_groups", tables["company_groups"]),
        lambda: write_model(
            "price_validity", flagged_prices.select(*prices.VALIDITY_COLUMNS)
        ),
        lambda: write_model("dim_company", rollups.dim_company(fact)),
        lambda: write_model("dim_area", rollups.dim_area(fact)),
        lambda: write_model("headline_rate", rollups.headline_rate(fact)),
    )
    return {name: stored_models[name] for name in CONTROL_COLUMNS}


def summarize_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's row count and control total."""
    return union_by_name(
        models[name].agg(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            (F.sum(column) if column else lit(None))
            .cast("double")
            .alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def _summarize_test_results(results: DataFrame) -> dict:
    counts = count_by(results, "status", ["pass", "warn", "fail"])
    return {**counts, "accepted": counts["fail"] == 0}
