"""Tests for the volume restatement audit and well turnover, using hand-calculated cases."""

import pytest

from tests.support import settings_with_window, make_declaration, month, tables, values
from wellbook.plans.warehouse.models import Models
from wellbook.plans.wells.turnover import count_well_movements
from wellbook.storage.table import Table

APR_JUN_SETTINGS = settings_with_window("2026-04", "2026-06")


def make_gas_declaration(well_id, area, million_m3, period="2026-05", **fields):
    volumes = {"prod_gas": 1000.0 * million_m3, "prod_pet": 0.0}
    return make_declaration(
        well_id, period, idareapermisoconcesion=area, **volumes, **fields
    )


def make_snapshot_models(*extra_rows):
    prior_rows = [
        make_gas_declaration(1, "A", 1),
        make_gas_declaration(2, "A", 2),
        make_gas_declaration(3, "B", 4, formacion="other"),
        make_gas_declaration(4, "B", 8),
    ]
    prior_rows += [make_gas_declaration(5, "D", 16), make_gas_declaration(6, "D", 32)]
    current_rows = [
        make_gas_declaration(1, "A", 1),
        make_gas_declaration(2, "C", 2),
        make_gas_declaration(3, "B", 4),
        make_gas_declaration(4, "B", 8),
        make_gas_declaration(5, "D", 17),
    ]
    current_rows += [
        make_gas_declaration(7, "E", 64),
        make_gas_declaration(1, "A", 1, "2026-06"),
        *extra_rows,
    ]
    correction = (1, 3, "C1", "B", month("2026-05"), 4.0)
    inputs = tables(
        prior_declarations=prior_rows,
        declarations=current_rows,
        reviewed_corrections=[correction],
    )
    return Models(inputs, APR_JUN_SETTINGS, named=False)


def test_classifies_every_well_movement_type():
    area_history_by_well = {1: "AAA", 2: "-AB", 3: "A0A", 4: "--A", 5: "-A0", 6: "AA-"}
    rows = [
        make_gas_declaration(
            well_id,
            area,
            0 if area == "0" else 30 * 31 * well_id,
            f"2026-0{month_number}",
        )
        for well_id, areas in area_history_by_well.items()
        for month_number, area in enumerate(areas, start=4)
        if area != "-"
    ]
    rows.append(make_gas_declaration(1, "A", 30, "2026-07", periodo=month("2026-06")))
    inputs = tables(declarations=rows)
    movements_df = count_well_movements(
        Models(inputs, APR_JUN_SETTINGS).fact,
        inputs["company_groups"],
        APR_JUN_SETTINGS.window,
    )
    june_df = movements_df.filter("period = '2026-06-01' and dimension = 'area'")
    assert values(
        june_df, "entity_id", "movement", "wells", "rate", "previous_rate"
    ) == [
        ("A", "continuing", 1, 32, 30),
        ("A", "first_seen", 1, 124, 0),
        ("A", "idle", 1, 0, 150),
        ("A", "moved_out", 1, 0, 60),
        ("A", "resumed", 1, 93, 0),
        ("A", "unreported", 1, 0, 180),
        ("B", "moved_in", 1, 62, 0),
    ]
    assert set(values(movements_df, "fluid", "period")) == {
        ("gas", month(f"2026-0{n}")) for n in (5, 6)
    }
