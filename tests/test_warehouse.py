"""Test the fact table, valuation and mart against hand-calculated values."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.support import (
    settings_with_window,
    ago,
    make_declaration,
    make_df,
    make_group_rule,
    month,
    make_quote,
    tables,
    values,
)
from wellbook.operators.checks import check_rules
from wellbook.plans.quality.model_tests import valuation_rules
from wellbook.plans.warehouse import rollups, valuation
from wellbook.plans.warehouse.build import build_warehouse, summarize_models
from wellbook.plans.warehouse.models import Models
from wellbook.plans.warehouse.prices import flag_prices
from wellbook.settings import DEFAULTS, MonthWindow
from wellbook.sources.tables import Tables
from wellbook.storage.table import Table


def build_fact(*declarations):
    return Models(tables(declarations=declarations)).fact


def build_well_valuation(declarations, quotes):
    models = Models(tables(declarations=declarations, reference_prices=quotes))
    return valuation.well_valuation(models.fact, models.quotes)


@pytest.mark.parametrize("start", [date(2026, 1, 15), date(2026, 9, 1)])
def test_month_window_rejects_mid_month_or_reversed_bounds(start):
    with pytest.raises(ValueError):
        MonthWindow(start, date(2026, 8, 1))


def test_amendment_takes_precedence_over_newer_original_unless_out_of_scope():
    fact_df = build_fact(
        make_declaration(1, prod_pet=1.0, rectificado="T", _sdc_batched_at=None),
        make_declaration(1, prod_pet=2.0),
        make_declaration(2, prod_pet=3.0),
        make_declaration(2, prod_pet=4.0, rectificado="t", formacion="other"),
        make_declaration(3, prod_pet=5.0, _sdc_batched_at=ago(hours=1)),
        make_declaration(3, prod_pet=6.0),
    )
    assert values(fact_df, "oil_m3") == [1.0, 3.0, 5.0]


def test_amendment_outside_window_still_supersedes_original():
    assert build_fact(
        make_declaration(), make_declaration(rectificado="t", periodo=month("2026-09"))
    ).isEmpty()


def test_well_with_two_facts_in_one_period_is_counted_once():
    mismatched_row = make_declaration(1, "2026-07", periodo=date(2026, 8, 20))
    models = Models(
        tables(
            declarations=[
                make_declaration(1),
                mismatched_row,
                make_declaration(2, prod_pet=0.0),
            ]
        )
    )
    company_month_df = rollups.build_company_month(models.legal_cells)
    assert values(company_month_df, "row_count", "well_count", "wells_with_oil") == [
        (3, 2, 1)
    ]


@pytest.mark.parametrize(
    ("wells", "rate", "productivity"),
    [
        ([("2026-01", 62.0, 15.5), ("2026-01", 0.0, 0.0)], 2.0, 4.0),
        ([("2026-04", 60.0, 0.0)], 2.0, None),
        ([("2026-01", 100.0, 31.0), ("2026-02", 56.0, 14.0)], 2.0, 4.0),
    ],
)
def test_headline_rate_divides_latest_month_by_calendar_and_effective_days(
    wells, rate, productivity
):
    rows = [
        make_declaration(n, p, prod_pet=oil, tef=days)
        for n, (p, oil, days) in enumerate(wells)
    ]
    headline_df = rollups.headline_rate(build_fact(*rows))
    assert values(headline_df, "rate_m3_per_day", "productivity_m3_per_day") == [
        (rate, productivity)
    ]
    assert values(headline_df, "rate_bbl_per_day") == [approx(12.57962154)]


def test_gas_quote_requires_valid_unit_energy_basis_and_positive_finite_price():
    quotes = [
        make_quote("gas", "2026-01", price) for price in (0.0, math.nan, math.inf, None)
    ]
    invalid_overrides = [
        {"energy_basis": "other"},
        {"energy_basis": None},
        {"price_unit": "bbl"},
    ]
    quotes += [
        make_quote("gas", "2026-02", 2.0, **override) for override in invalid_overrides
    ]
    quotes += [
        make_quote("gas", "2026-03", 3.0, price_unit="MMBtu"),
        make_quote("gas", "2026-09", 4.0),
    ]
    flagged_df = flag_prices(make_df("reference_prices", quotes), DEFAULTS)
    assert values(flagged_df.filter("price_valid"), "price", "is_ambiguous") == [
        (3.0, False)
    ]


def test_oil_valuation_requires_valid_price_for_same_month():
    volumes = [("2026-01", 10.0), ("2026-01", 0.0), ("2026-01", -1.0)]
    volumes += [(period, 10.0) for period in ("2026-02", "2026-03", "2026-04")]
    quotes = [make_quote("oil", "2026-01", 80.0), make_quote("oil", "2026-03", 0.0)]
    quotes += [make_quote("oil", "2026-04", 80.0)] * 2
    wells_df = build_well_valuation(
        [make_declaration(n, p, prod_pet=oil) for n, (p, oil) in enumerate(volumes)],
        quotes,
    )
    assert values(wells_df, "well_id", "oil_status", "oil_usd") == [
        (0, "available", approx(5031.848616)),
        (1, "available", 0.0),
        (2, "invalid_volume", None),
        (3, "missing_price", None),
        (4, "invalid_price", None),
        (5, "missing_price", None),
    ]


def test_gas_energy_requires_volume_but_not_price():
    volumes = [
        ("2026-01", 1.0),
        ("2026-01", math.nan),
        ("2026-02", 1.0),
        ("2026-03", 1.0),
    ]
    quotes = [
        make_quote("gas", "2026-01", 2.0),
        make_quote("gas", "2026-02", 0.0, energy_basis=None),
    ]
    wells_df = build_well_valuation(
        [make_declaration(n, p, prod_gas=gas) for n, (p, gas) in enumerate(volumes)],
        quotes,
    )
    expected_mmbtu = approx(36.585994723462186, rel=1e-14)
    assert values(wells_df, "well_id", "gas_status", "gas_mmbtu", "gas_usd") == [
        (0, "reference_scenario", expected_mmbtu, approx(73.17198944692437, rel=1e-14)),
        (1, "invalid_volume", None, None),
        (2, "invalid_energy_basis", expected_mmbtu, None),
        (3, "missing_price", expected_mmbtu, None),
    ]


def test_entity_valuation_has_null_pct_for_zero_base_and_null_delta_across_gap():
    oil_by_period = {"2026-01": 0.0, "2026-02": 20.0, "2026-04": 40.0}
    wells_df = build_well_valuation(
        [
            make_declaration(1, period, prod_pet=volume)
            for period, volume in oil_by_period.items()
        ],
        [make_quote("oil", period, 1 / 6.28981077) for period in oil_by_period],
    )
    totals_df = valuation.compute_entity_valuation(wells_df).filter(
        "entity_type = 'area'"
    )
    assert values(
        totals_df, "oil_usd", "oil_ytd_usd", "oil_mom_delta", "oil_mom_pct"
    ) == [
        (0.0, 0.0, None, None),
        (approx(20), approx(20), approx(20), None),
        (approx(40), None, None, None),
    ]


def test_valuation_rules_detect_incorrect_factor_and_value():
    wells_df = build_well_valuation(
        [make_declaration()],
        [make_quote("oil", "2026-08", 80.0), make_quote("gas", "2026-08", 2.0)],
    )
    corrupted_df = wells_df.withColumns(
        {"gas_m3": wells_df.gas_m3 * 1.001, "oil_usd": wells_df.oil_usd + 1}
    )
    failed_df = check_rules(corrupted_df, valuation_rules()).filter("status = 'fail'")
    assert values(failed_df, "rule") == ["gas_energy_factor", "oil_value_recomputes"]


def test_company_maps_to_group_only_within_rule_effective_dates():
    rows = [
        make_declaration(1, "2026-06"),
        make_declaration(1, "2026-07"),
        make_declaration(2, idempresa=None),
    ]
    models = Models(
        tables(
            declarations=rows, company_groups=[make_group_rule("C1", "2026-06-02", "")]
        )
    )
    companies_df = models.directory.filter("dimension = 'company'")
    assert values(
        companies_df, "entity_id", "entity_name", "rule_version", "legal_companies"
    ) == [
        ("C1", "Company One", None, "C1=Company One"),
        ("G", "The Group", "v1", "C1=Company One"),
        ("__missing__", "Company One", None, "__missing__=Company One"),
    ]


def test_panel_distinguishes_zero_absent_and_unknown_values():
    rows = [
        make_declaration(1, "2026-05", prod_pet=0.0),
        make_declaration(2, "2026-06", idareapermisoconcesion="A2"),
        make_declaration(2, "2026-07", idareapermisoconcesion="A2", prod_pet=None),
    ]
    quotes = [
        make_quote("oil", f"2026-0{month_number}", 80.0)
        for month_number in (5, 6, 7, 8)
    ]
    models = Models(
        tables(declarations=rows, reference_prices=quotes),
        settings_with_window("2026-05", "2026-08"),
    )
    area_df = models.panel.filter("entity_id = 'A1' and fluid = 'oil'")
    assert [
        row[1:] for row in values(area_df, "period", "volume", "is_absent", "value_usd")
    ] == [
        (0.0, False, 0.0),
        (0.0, True, 0.0),
        (0.0, True, None),
        (0.0, True, None),
    ]


def test_build_is_always_written_but_accepted_only_if_tests_pass(spark, out):
    quotes = [make_quote("oil", "2026-08", 80.0), make_quote("gas", "2026-08", 2.0)]
    settings = settings_with_window("2026-08", "2026-08")
    rows = [make_declaration(1), make_declaration(2, tef=40.0)]
    valid_build = build_warehouse(
        tables(declarations=rows, reference_prices=quotes), settings, out
    )
    assert valid_build.accepted
    assert values(valid_build.tests.filter("status != 'pass'"), "rule") == [
        "fact_effective_days_range"
    ]

    rows = [
        make_declaration(1, prod_pet=-1.0),
        make_declaration(2, idempresa=None, areapermisoconcesion="x"),
    ]
    invalid_build = build_warehouse(
        tables(declarations=rows, reference_prices=quotes * 2), settings, out
    )
    assert not invalid_build.accepted
    assert values(invalid_build.tests.filter("status = 'fail'"), "rule") == [
        "company_id_not_null",
        "company_month_is_identified",
        "mart_is_publishable",
        "one_name_per_month",
        "price_month_unique",
    ]
    assert ("area_month", 1, 9.0) in values(summarize_models(invalid_build.models))
    assert values(Table(spark, f"{out}/well_month_fact").read(), "oil_m3") == [
        -1.0,
        10.0,
    ]


def test_company_groups_seed_is_read_as_strings(spark, tmp_path):
    header = ",".join(make_group_rule("", "", ""))
    (tmp_path / "company_groups.csv").write_text(
        f'{header}\n007,1,"A, B",2023-01-01,,1.0\n'
    )
    groups_df = Tables(spark, str(tmp_path))["company_groups"]
    assert values(groups_df) == [("007", "1", "A, B", "2023-01-01", None, "1.0")]
