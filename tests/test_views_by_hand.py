"""Test rankings, dimensions and map views against hand-calculated values for a small basin.

Gas in million m3 by area, from January 2025 to February 2026. A dash is a month without a report.

=======  ===  ===  ===  ===  ===  ===  ===  =====
month      A    B    C    D    E    F    G  total
=======  ===  ===  ===  ===  ===  ===  ===  =====
2025-01   62   31   31   31   31   31    -    217
2025-02   28    -    -    -    -    -    -     28
2026-01  124   93   93    0    -   31   31    372
2026-02   56    -    -    -    -    -    -     56
=======  ===  ===  ===  ===  ===  ===  ===  =====

In 2026-01, C has two wells. Gas is worth 1,000 USD per million m3, but has no price in 2025-02.
"""

import pytest
from pytest import approx

from tests.support import (
    settings_with_window,
    make_box,
    make_declaration,
    feature,
    make_df,
    make_layer,
    month,
    make_quote,
    values,
    write_tables,
)
from wellbook.catalog import QUERIES
from wellbook.plans.warehouse.leagues import contribution_bridge

JAN_25, FEB_25, JAN_26, FEB_26 = map(
    month, ["2025-01", "2025-02", "2026-01", "2026-02"]
)
GAS_AREAS_FILTER = "fluid = 'gas' and dimension = 'area'"
RANKING_FILTER = f"{GAS_AREAS_FILTER} and period = '2026-01-01'"
GAS_PRICE = 1000 * 0.028316846592 / 1036


def make_gas_declaration(well, period, area, gas, **fields):
    overrides = {
        "idareapermisoconcesion": area,
        "areapermisoconcesion": f"Area {area}",
        **fields,
    }
    return make_declaration(well, period, prod_gas=1000.0 * gas, **overrides)


@pytest.fixture(scope="module")
def view(spark, tmp_path_factory):
    rows = [
        make_gas_declaration(1, "2025-01", "A", 62),
        make_gas_declaration(1, "2025-02", "A", 28, prod_pet=None),
    ]
    rows += [
        make_gas_declaration(well, "2025-01", area, 31)
        for well, area in enumerate("BCDF", start=2)
    ]
    rows += [
        make_gas_declaration(6, "2025-01", "E", 31, areapermisoconcesion="Álamo"),
        make_gas_declaration(1, "2026-01", "A", 124, prod_pet=None),
        make_gas_declaration(2, "2026-01", "B", 93, idempresa=None, empresa=None),
        make_gas_declaration(3, "2026-01", "C", 62, areapermisoconcesion="Cerro"),
        make_gas_declaration(
            7,
            "2026-01",
            "C",
            31,
            areapermisoconcesion="Cañadón",
            idempresa="",
            empresa="",
        ),
        make_gas_declaration(4, "2026-01", "D", 0, areapermisoconcesion="Bajo"),
        make_gas_declaration(5, "2026-01", "F", 31, areapermisoconcesion=None),
        make_gas_declaration(8, "2026-01", "G", 31, prod_pet=-1.0),
        make_gas_declaration(1, "2026-02", "A", 56, empresa="Renamed"),
    ]
    prices = [
        make_quote("gas", period, GAS_PRICE)
        for period in ("2025-01", "2026-01", "2026-02")
    ]
    prices += [make_quote("oil", "2026-01", 100.0), make_quote("oil", "2026-02", 0.0)]
    shapes = [
        ("B", "AREA B", 0),
        ("B", "Area b", 1),
        ("E", "Alamo", 4),
        ("G", "Area G", 8),
    ]
    layer = make_layer(
        1,
        *[feature(area, name, [make_box(x, 0, x + 2, 2)]) for area, name, x in shapes],
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("basin"),
        declarations=rows,
        reference_prices=prices,
        company_groups=[],
        map_layers=[layer],
    )

    def run_query(name, where, columns=""):
        result_df = QUERIES[name](
            spark, data_dir, settings_with_window("2025-01", "2026-02")
        )
        return values(result_df.filter(where), *columns.split())

    return run_query


def approx_rows(*rows):
    return [approx(row) for row in rows]


def test_entity_ranking(view):
    where = f"{RANKING_FILTER} and mode = 'value' and comparison = 'yoy'"
    columns = "volume_rank entity_id shown base delta pct share_pct"
    assert view("entity_ranking", where, columns) == approx_rows(
        (1, "A", 124_000, 62_000, 62_000, 100, 100 / 3),
        (2, "B", 93_000, 31_000, 62_000, 200, 25),
        (3, "C", 93_000, 31_000, 62_000, 200, 25),
        (4, "F", 31_000, 31_000, 0, 0, 100 / 12),
        (5, "G", 31_000, 0, 31_000, None, 100 / 12),
        (6, "D", 0, 31_000, -31_000, -100, 0),
        (7, "E", 0, 31_000, -31_000, -100, 0),
    )


def test_ranking_filter_sort(view):
    areas_by_list = {}
    for name, _, area in view(
        "ranking_filter_sort", RANKING_FILTER, "list_name position entity_id"
    ):
        areas_by_list[name] = areas_by_list.get(name, "") + area
    assert areas_by_list == {
        "growing": "BCAG",
        "declining": "DE",
        "producing": "CABFG",
        "inactive": "ED",
    }


def test_top_entities(view):
    columns = "volume_rank entity_name rate producing_wells yoy_rate_pct"
    assert view("top_entities", RANKING_FILTER, columns) == [
        (1, "Area A", 4, 1, 100),
        (2, "Area B", 3, 1, 200),
        (3, "Cañadón", 3, 2, 200),
        (4, "Sin área declarada", 1, 1, 0),
        (5, "Area G", 1, 1, None),
    ]


def test_top_concentration(view):
    where = (
        f"{GAS_AREAS_FILTER} and period in ('2025-01-01', '2025-03-01', '2026-01-01')"
    )
    columns = (
        "total_volume top5_volume top5_share_pct yoy_top5_share_pct top5_share_yoy_pp"
    )
    assert view("top_concentration", where, columns) == approx_rows(
        (0, 0, None, None, None),
        (217, 186, 600 / 7, None, None),
        (372, 372, 100, 600 / 7, 100 / 7),
    )


def test_contribution_bridge(view):
    where = f"{GAS_AREAS_FILTER} and month(period) = 1"
    assert view(
        "contribution_bridge", where, "period position entity_id rate_delta"
    ) == [
        (JAN_25, 1, "rest", None),
        (JAN_26, 1, "A", 2),
        (JAN_26, 2, "B", 2),
        (JAN_26, 3, "C", 2),
        (JAN_26, 4, "D", -1),
        (JAN_26, 5, "E", -1),
        (JAN_26, 6, "rest", 1),
    ]


def test_contribution_bridge_does_not_treat_near_equal_deltas_as_ties():
    deltas = {**dict.fromkeys("ABCDE", 1.0), "F": 1 + 3e-10}
    deltas_df = make_df(
        "fluid string, dimension string, period date, entity_id string, yoy_rate_delta double",
        [("gas", "area", JAN_26, area, delta) for area, delta in deltas.items()],
    )
    names_df = make_df("entity_id string, dimension string, entity_name string", [])
    steps = values(contribution_bridge(deltas_df, names_df), "position", "entity_id")
    assert [area for _, area in steps] == ["F", "A", "B", "C", "D", "rest"]


def test_largest_mover(view):
    where = f"{GAS_AREAS_FILTER} and (period < '2025-03-01' or period = '2026-01-01')"
    assert view("largest_mover", where, "period mode comparison entity_id delta") == [
        (FEB_25, "volume", "mom", "A", -34),
        (JAN_26, "value", "yoy", "A", approx(62_000)),
        (JAN_26, "volume", "mom", "A", 124),
        (JAN_26, "volume", "yoy", "A", 62),
    ]


def test_leader_series(view):
    where = f"{GAS_AREAS_FILTER} and selected_period = '2025-02-01'"
    assert view(
        "leader_series", where, "leader_rank entity_id period volume value_usd"
    ) == [
        (1, "A", JAN_25, 62, approx(62_000)),
        (1, "A", FEB_25, 28, None),
        (2, "B", JAN_25, 31, approx(31_000)),
        (2, "B", FEB_25, 0, None),
        (3, "C", JAN_25, 31, approx(31_000)),
        (3, "C", FEB_25, 0, None),
    ]


def test_monthly_leaderboard(view):
    where = "dimension = 'company' or position between 6 and 8"
    assert view(
        "monthly_leaderboard", where, "dimension position period entity_id oil_m3"
    ) == [
        ("area", 6, JAN_26, "G", -1),
        ("area", 7, JAN_26, "A", None),
        ("area", 8, FEB_25, "A", None),
        ("company", 1, FEB_26, "C1", 10),
        ("company", 2, JAN_26, "C1", 29),
        ("company", 3, JAN_26, "", 10),
        ("company", 4, JAN_26, None, 10),
        ("company", 5, FEB_25, "C1", None),
        ("company", 6, JAN_25, "C1", 60),
    ]


def test_entity_counts(view):
    columns = (
        "period entity_count reported_count producing_count idle_count absent_count"
    )
    assert view(
        "entity_counts", f"{GAS_AREAS_FILTER} and period >= '2025-12-01'", columns
    ) == [
        (month("2025-12"), 7, 0, 0, 0, 7),
        (JAN_26, 7, 6, 5, 1, 1),
        (FEB_26, 7, 1, 1, 0, 6),
    ]


def test_ytd_growth(view):
    where = f"{GAS_AREAS_FILTER} and entity_id = 'A' and month(period) < 3"
    columns = "ytd_volume prior_ytd_volume ytd_volume_pct ytd_value_usd ytd_value_pct"
    assert view("ytd_growth", where, columns) == approx_rows(
        (62, None, None, 62_000, None),
        (90, None, None, None, None),
        (124, 62, 100, 124_000, 100),
        (180, 90, 100, 180_000, None),
    )


def test_year_overlay(view):
    where = f"{GAS_AREAS_FILTER} and entity_id in ('D', 'E') and mode = 'volume' and month < 3"
    assert view(
        "year_overlay", where, "entity_id month year_1 year_2 year_3 value_1 value_2"
    ) == [
        ("D", 1, 2026, 2025, None, 0, 31),
        ("D", 2, 2026, 2025, None, None, None),
        ("E", 1, 2025, None, None, 31, None),
        ("E", 2, 2025, None, None, None, None),
    ]


def test_history_coverage(view):
    assert view(
        "history_coverage", "entity_id in ('A', 'G') and requested_months < 36"
    ) == [
        ("area", "A", 0, 14, JAN_25, 4, 10, True, True),
        ("area", "A", 12, 12, month("2025-03"), 2, 10, True, True),
        ("area", "A", 24, 24, JAN_25, 4, 10, True, False),
        ("area", "G", 0, 2, JAN_26, 1, 1, True, True),
        ("area", "G", 12, 12, JAN_26, 1, 1, True, False),
        ("area", "G", 24, 24, JAN_26, 1, 1, True, False),
    ]


def test_dim_company(view):
    assert view("dim_company", "true") == [
        (None, None, 1, JAN_26, JAN_26),
        ("", "", 1, JAN_26, JAN_26),
        ("C1", "Renamed", 7, JAN_25, FEB_26),
    ]


def test_dim_area(view):
    assert view("dim_area", "area_id in ('B', 'C', 'F')") == [
        ("B", "Area B", 1, 1, JAN_25, JAN_26),
        ("C", "Cañadón", 2, 2, JAN_25, JAN_26),
        ("F", "Area F", 1, 1, JAN_25, JAN_26),
    ]


def test_map_coverage(view):
    assert view("map_coverage", "fluid = 'gas' and period >= '2025-12-01'") == [
        ("gas", month("2025-12"), 7, 3, 0, 0, 0, 0, None),
        ("gas", JAN_26, 7, 3, 6, 2, 372, 124, approx(100 / 3)),
        ("gas", FEB_26, 7, 3, 1, 0, 56, 0, 0),
    ]


def test_map_symbols(view):
    where = "fluid = 'gas' and mode = 'volume' and period >= '2026-01-01'"
    assert view(
        "map_symbols", where, "period area_id anchor_lon map_value scale_max radius"
    ) == [
        (JAN_26, "B", -69.99, 93, 93, 28),
        (JAN_26, "E", -69.95, None, 93, 0),
        (JAN_26, "G", -69.91, 31, 93, approx(16.165808)),
        (FEB_26, "B", -69.99, None, 0, 0),
        (FEB_26, "E", -69.95, None, 0, 0),
        (FEB_26, "G", -69.91, None, 0, 0),
    ]


def test_valuation_coverage(view):
    columns = "period status fact_rows volume value_usd"
    assert view(
        "valuation_coverage", "fluid = 'oil' and period > '2025-01-01'", columns
    ) == [
        (FEB_25, "missing_price", 1, 0, None),
        (JAN_26, "available", 5, approx(314.4905385), approx(31_449.05385)),
        (JAN_26, "invalid_volume", 2, approx(-6.28981077), None),
        (FEB_26, "invalid_price", 1, approx(62.8981077), None),
    ]
