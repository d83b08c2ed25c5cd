"""Test time series, rankings and CSV exports against hand-computed results."""

import csv
from pathlib import Path

from pytest import approx

from tests.support import (
    settings_with_window,
    make_declaration,
    month,
    make_quote,
    tables,
    values,
)
from wellbook.plans.analysis import cards, downloads, rankings, series
from wellbook.plans.warehouse.entities import BASIN, SUB_BASIN_DIMENSIONS
from wellbook.plans.warehouse.models import Models

JAN_APR_SETTINGS = settings_with_window("2026-01", "2026-04")


def make_gas_basin_models(million_m3_by_month, settings=JAN_APR_SETTINGS, quotes=()):
    rows = [
        make_declaration(1, period, prod_gas=volume * 1000.0)
        for period, volume in million_m3_by_month.items()
    ]
    return Models(tables(declarations=rows, reference_prices=quotes), settings, [BASIN])


def read_csv_rows(folder):
    return [
        row
        for path in sorted(Path(folder).glob("*.csv"))
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def test_missing_month_stays_null_and_is_not_used_as_mom_baseline():
    panel = make_gas_basin_models({"2026-01": 0, "2026-02": 20, "2026-04": 10}).panel
    series_df = series.production_series(panel, JAN_APR_SETTINGS.window.last(3))
    gas_df = series_df.filter("fluid = 'gas' and mode = 'volume'")
    assert values(gas_df, "period", "shown", "mom_delta", "mom_pct") == [
        (month("2026-02"), 20.0, 20.0, None),
        (month("2026-03"), None, None, None),
        (month("2026-04"), 10.0, None, None),
    ]


def test_record_high_uses_latest_tie_and_is_null_if_a_month_is_unpriced():
    quotes = [make_quote("gas", "2026-01", 2.0), make_quote("gas", "2026-04", 2.0)]
    panel = make_gas_basin_models(
        {"2026-01": 20, "2026-02": 20, "2026-04": 10}, quotes=quotes
    ).panel
    april_df = series.production_kpis(panel).filter(
        "fluid = 'gas' and period = '2026-04-01'"
    )
    assert values(april_df, "mode", "ytd", "record_period") == [
        ("value", None, None),
        ("volume", None, month("2026-02")),
    ]


def test_output_per_well_uses_calendar_days_and_is_null_without_active_wells():
    rows = [make_declaration(well, "2024-02", prod_gas=0.029) for well in range(10)]
    settings = settings_with_window("2024-02", "2024-03")
    idle_row = make_declaration(1, "2024-03", prod_gas=0.0)
    panel = Models(
        tables(declarations=[*rows, idle_row]), settings, [BASIN]
    ).volume_panel
    gas_df = series.activity_series(panel, settings.window).filter("fluid = 'gas'")
    assert values(gas_df, "wells", "per_well_day", "mom_net_wells") == [
        (0, None, -10),
        (10, approx(1.0), None),
    ]


def test_only_price_kpi_uses_mom_baseline_before_window():
    models = make_gas_basin_models(
        {"2026-01": 1},
        quotes=[make_quote("gas", "2025-12", 2.0), make_quote("gas", "2026-01", 3.0)],
    )
    metrics = cards.kpi_metrics(
        models.panel, models.tables["reference_prices"], JAN_APR_SETTINGS.window
    )
    assert set(values(metrics.dropna(subset="mom_pct"), "kind", "mom_pct")) == {
        ("price", 50.0)
    }


def test_search_ignores_case_and_accents_and_preserves_rank_and_share():
    rows = [
        make_declaration(1, prod_gas=15.0, idempresa="X", empresa=" Operador  Ágil"),
        make_declaration(2, prod_gas=85.0),
    ]
    models = Models(tables(declarations=rows), dimensions=SUB_BASIN_DIMENSIONS)
    matches_df = rankings.entity_search(models, ["OR AGIL ", "a.i"]).filter(
        "fluid = 'gas'"
    )
    assert values(matches_df, "display_name", "volume_rank", "share_pct") == [
        ("OPERADOR ÁGIL", 2, approx(15.0))
    ]


def test_production_export_has_units_in_headers_and_leaves_nulls_empty(out):
    models = make_gas_basin_models(
        {"2026-01": 2, "2026-02": 3}, quotes=[make_quote("gas", "2026-02", 2.0)]
    )
    downloads.export_production(models, JAN_APR_SETTINGS.window, out)
    gas_rows = read_csv_rows(f"{out}/gas-volume")
    assert [row["period"][:7] for row in gas_rows] == [
        "2026-01",
        "2026-02",
        "2026-03",
        "2026-04",
    ]
    assert (
        float(gas_rows[0]["volume_m3"]),
        gas_rows[0]["value_usd"],
        gas_rows[0]["benchmark"],
    ) == (2e6, "", "")
    assert (float(gas_rows[1]["mom_delta_m3"]), gas_rows[1]["benchmark"]) == (
        1e6,
        "GAS_HUB_MONTHLY",
    )
    oil_row = read_csv_rows(f"{out}/oil-value")[0]
    assert {"volume_bbl", "mom_delta_usd"} <= set(oil_row)
    assert "benchmark" not in oil_row


def test_gas_history_export_includes_energy_basis_only_for_usd_values(out):
    models = Models(
        tables(declarations=[make_declaration(1, "2026-03")]),
        JAN_APR_SETTINGS,
        SUB_BASIN_DIMENSIONS,
    )
    downloads.export_entity_history(models, JAN_APR_SETTINGS.window, out)
    value_rows = read_csv_rows(f"{out}/gas-value/dimension=area")
    assert [row["energy_basis"] for row in value_rows] == ["AVERAGE_1036_BTU_V1"] * 2
    volume_row = read_csv_rows(f"{out}/gas-volume/dimension=company")[0]
    assert "shown_m3" in volume_row
    assert "energy_basis" not in volume_row
