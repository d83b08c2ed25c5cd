"""Test well estimates against exact results and held-out months."""

import json
import math
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql.functions import add_months, col, length, lit
from pytest import approx

from tests.compare import run_sql
from tests.support import (
    settings_with_window,
    make_declaration,
    make_df,
    month,
    tables,
    values,
)
from wellbook.catalog import load_sql
from wellbook.plans.warehouse.models import Models
from wellbook.plans.wells import queries, sketches
from wellbook.plans.wells.decline import fit_decline
from wellbook.plans.wells.nowcast import FEATURES, run_nowcast
from wellbook.sources.tables import Tables

AUGUST = month("2026-08")


@pytest.fixture(scope="module")
def producing(sample_dir):
    """Return ((fluid, dimension, entity), period, well, daily rate) for each producing fact row."""
    rows = []
    for fact in run_sql(load_sql("entity_facts"), sample_dir).to_pylist():
        for fluid, column, factor in (
            ("oil", "oil_m3", 6.28981077),
            ("gas", "gas_km3", 1000),
        ):
            if (fact[column] or 0) > 0:
                entity = (fluid, fact["dimension"], fact["entity_id"])
                rate = fact[column] * factor / fact["days_in_month"]
                rows.append((entity, fact["period"], fact["well_id"], rate))
    return rows


def test_approx_well_counts_are_close_to_exact_counts(spark, sample_dir, producing):
    wells_by_key = defaultdict(list)
    for entity, period, well, _ in producing:
        for span in (str(period.year), "all"):
            wells_by_key[(*entity, span)].append(well)
    actual = values(queries.approx_producing_wells(spark, sample_dir))
    assert {row[:4]: row[4] for row in actual} == {
        key: len(wells) for key, wells in wells_by_key.items()
    }
    for *key, _, estimate in actual:
        assert estimate == approx(len(set(wells_by_key[tuple(key)])), rel=0.03, abs=1)


def test_sketches_have_bounded_size_and_deduplicate_wells_across_months(spark):
    fact_df = spark.range(400_000).select(
        (col("id") % 200_000).alias("well_id"),
        add_months(lit(AUGUST), -(col("id") / 200_000).cast("int")).alias("period"),
        *[lit(None).cast("string").alias(name) for name in ("company_id", "area_id")],
        lit(1.0).alias("oil_m3"),
        lit(0.0).alias("gas_km3"),
    )
    sketches_df = sketches.build_monthly_well_sketches(
        fact_df, make_df("company_groups", [])
    )
    assert max(values(sketches_df.select(length("wells").alias("size")))) < 17_000
    estimates = values(sketches.estimate_distinct_wells(sketches_df), "approx_wells")
    assert estimates == [approx(200_000, rel=0.03)] * 6


def test_quantile_rank_error_is_within_one_percent(spark, sample_dir, producing):
    rates_by_key = defaultdict(list)
    for entity, period, _, rate in producing:
        rates_by_key[(*entity, period)].append(rate)
    actual = values(queries.approx_well_rate_quantiles(spark, sample_dir))
    assert len(actual) == len(rates_by_key)
    for *key, count, p10, p50, p90, max_rate in actual:
        rates = sorted(rates_by_key[tuple(key)])
        assert (count, max_rate) == (len(rates), approx(rates[-1]))
        for quantile, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            low = rates[max(math.floor((quantile - 0.01) * count) - 1, 0)]
            high = rates[min(math.ceil((quantile + 0.01) * count), count - 1)]
            assert low * (1 - 1e-12) <= estimate <= high * (1 + 1e-12)


def test_decline_fit_recovers_parameters_from_sparse_multi_year_history():
    elapsed_months = {
        "2019-01": 0,
        "2019-02": 1,
        "2020-01": 12,
        "2024-05": 64,
        "2024-06": 65,
        "2026-01": 84,
    }
    rows = [
        make_declaration(1, p, prod_pet=500 * 0.98**n, tef=10.0)
        for p, n in elapsed_months.items()
    ]
    rows += [make_declaration(2, period) for period in list(elapsed_months)[:5]]
    rows.append(make_declaration(2, "2021-01", periodo=month("2020-01")))
    settings = settings_with_window("2019-01", "2026-08")
    fits_df = fit_decline(
        Models(tables(declarations=rows), settings).fact, settings.window
    )
    assert values(fits_df.filter("fluid = 'oil'")) == [
        (1, "oil", month("2019-01"), 6, approx(50), approx(0.98), approx(50 * 0.98**91))
    ]


def test_nowcast_outperforms_carry_forward_baseline_without_data_leakage(
    spark, sample_dir, tmp_path, out
):
    fact_df = Models(Tables(spark, sample_dir)).fact
    rows = values(run_nowcast(fact_df, AUGUST, out))
    labeled_rows = [row for row in rows if row[3] is not None]
    model_error = sum(
        abs(predicted - actual) for _, _, predicted, actual in labeled_rows
    )
    assert model_error < sum(
        abs(baseline - actual) for _, baseline, _, actual in labeled_rows
    )
    assert all(0 <= predicted < math.inf for _, _, predicted, _ in rows)

    report = json.loads(Path(out, "report.json").read_text())
    assert report["model_mae_m3"] == approx(model_error / len(labeled_rows))
    assert GeneralizedLinearRegressionModel.load(f"{out}/model").numFeatures == len(
        FEATURES
    )

    history_only_df = run_nowcast(
        fact_df.filter(col("period") < AUGUST), AUGUST, str(tmp_path / "blind")
    )
    assert [row[2] for row in values(history_only_df)] == approx(
        [row[2] for row in rows]
    )


@pytest.mark.parametrize("months", [["2026-07"], ["2026-05", "2026-06", "2026-07"]])
def test_nowcast_handles_minimal_history(out, months):
    rows = [make_declaration(1, period, tef=None) for period in months]
    rows += [
        make_declaration(2, "2026-07", prod_pet=0.0),
        make_declaration(3, "2026-07", prod_pet=-1.0),
    ]
    estimates_df = run_nowcast(Models(tables(declarations=rows)).fact, AUGUST, out)
    assert values(estimates_df) == [
        (1, 10.0, approx(10, rel=0.1), None),
        (2, 0.0, 0.0, None),
    ]
