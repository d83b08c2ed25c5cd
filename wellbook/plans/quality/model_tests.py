"""Data quality rules for the raw table and each warehouse model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from wellbook.fluids import FLUID_NAMES, GAS, MMBTU_PER_M3, OIL
from wellbook.functions.calendar import in_window
from wellbook.functions.numbers import exceeds_tolerance
from wellbook.operators.checks import (
    Rule,
    check_rules,
    all_rows_rule,
    no_rows_rule,
    not_null_rule,
    unique_rule,
    with_orphan_flag,
)
from wellbook.operators.joins import prepend_literal_columns, union_by_name
from wellbook.plans.quality.anomalies import find_name_conflicts
from wellbook.plans.quality.publication import publication_errors
from wellbook.plans.quality.reconcile import (
    level_totals,
    reconcile_hierarchy,
    reconcile_rollup,
)
from wellbook.plans.warehouse import rollups
from wellbook.plans.warehouse.entities import (
    AREA,
    SUB_BASIN_DIMENSIONS,
    COMPANY,
    DIMENSIONS,
)
from wellbook.plans.warehouse.facts import FACT_KEY, period_matches_key
from wellbook.plans.warehouse.panel import PANEL_KEY
from wellbook.settings import MonthWindow
from wellbook.sources.schemas import SOURCE_KEY
from wellbook.storage.scratch import materialize

# A month has at most 31 days; the extra half day allows for rounding in the source.
MAX_EFFECTIVE_DAYS = 31.5


def raw_rules() -> list[Rule]:
    """Return the rules for raw declarations."""
    return [
        not_null_rule("raw_key_not_null", *SOURCE_KEY),
        no_rows_rule("raw_amended_accepted", ~col("rectificado").isin("t", "f")),
    ]


def fact_rules() -> list[Rule]:
    """Return the fact table rules that depend on declared source values."""
    has_plausible_days = col("effective_days").between(0, MAX_EFFECTIVE_DAYS)
    return [
        no_rows_rule("fact_effective_days_range", ~has_plausible_days, severity="warn"),
        all_rows_rule("fact_period_matches_key", period_matches_key()),
    ]


def dimension_rules(dimension: str) -> list[Rule]:
    """Return the rules for the company or area dimension."""
    return [
        not_null_rule(f"{dimension}_{suffix}_not_null", f"{dimension}_{suffix}")
        for suffix in ("id", "name")
    ]


def headline_rules(window: MonthWindow) -> list[Rule]:
    """Return the rule requiring exactly one headline row, for the cutoff month."""
    is_single_cutoff_row = (count("*") == 1) & (F.max("period") == window.cutoff)
    return [Rule("headline_at_cutoff", when(is_single_cutoff_row, 0).otherwise(1))]


def valuation_rules() -> list[Rule]:
    """Return consistency rules for a well valuation's statuses, values and gas energy factor."""
    energy = col("gas_mmbtu")
    rules = [
        unique_rule("valuation_key_unique", *FACT_KEY),
        no_rows_rule(
            "gas_energy_factor",
            exceeds_tolerance(energy, col("gas_m3") * MMBTU_PER_M3, 1e-9, energy),
        ),
    ]
    for fluid, quantity in ((OIL, col("oil_bbl")), (GAS, energy)):
        usd = col(f"{fluid.name}_usd")
        price = col(f"{fluid.name}_price")
        is_valued = col(f"{fluid.name}_status") == fluid.valued_status
        matches_recomputed = usd.isNull() | ~exceeds_tolerance(
            usd, quantity * price, 0.01, scale=usd
        )
        rules += [
            all_rows_rule(
                f"{fluid.name}_status_matches_value", is_valued == usd.isNotNull()
            ),
            all_rows_rule(f"{fluid.name}_value_recomputes", matches_recomputed),
        ]
    return rules


def price_rules() -> list[Rule]:
    """Return the rules for staged prices."""
    return [
        all_rows_rule("price_is_valid", col("price_valid")),
        all_rows_rule("price_is_sourced", col("provenance_ok")),
        no_rows_rule("price_month_unique", col("is_ambiguous")),
    ]


def column_constraints(
    declarations: DataFrame, fact: DataFrame, window: MonthWindow
) -> DataFrame:
    """Run the column rules on the raw, fact, dimension and headline tables."""
    tested_columns = ["year", "month", "period", "effective_days"]
    tested_columns += [
        f"{dimension}_{suffix}"
        for dimension in SUB_BASIN_DIMENSIONS
        for suffix in ("id", "name")
    ]
    fact = materialize(
        fact.select(*tested_columns, "well_id", "oil_m3", "batched_at", "data_date")
    )
    return union_by_name(
        [
            check_rules(declarations, raw_rules()),
            check_rules(fact, fact_rules()),
            check_rules(rollups.dim_company(fact), dimension_rules(COMPANY)),
            check_rules(rollups.dim_area(fact), dimension_rules(AREA)),
            check_rules(rollups.headline_rate(fact), headline_rules(window)),
        ]
    )


def check_models(models: Mapping[str, DataFrame], window: MonthWindow) -> DataFrame:
    """Test a build's stored models and return one result row per model and rule."""
    suites = [
        (name, models[name], rules) for name, rules in _table_rules(window).items()
    ]
    suites += _build_cross_model_checks(models)
    return union_by_name(
        prepend_literal_columns(check_rules(df, rules), model=name)
        for name, df, rules in suites
    )


def _table_rules(window: MonthWindow) -> dict[str, list[Rule]]:
    """Return the single-table rules, keyed by model name."""
    reported_rate = col("rate_bbl_per_day")
    expected_rate = OIL.to_base(col("oil_m3")) / col("days_in_month")
    return {
        "company_groups": [
            not_null_rule(
                "group_ids_not_null", "legal_operator_id", "operator_group_id"
            ),
            unique_rule("group_rule_unique", "legal_operator_id", "valid_from"),
        ],
        "well_month_fact": [
            *fact_rules(),
            not_null_rule("fact_key_not_null", "well_month_id", *FACT_KEY, "period"),
            unique_rule("fact_key_unique", *FACT_KEY),
            all_rows_rule("fact_period_in_window", in_window(col("period"), window)),
        ],
        "dim_company": [
            *dimension_rules(COMPANY),
            unique_rule("company_id_unique", "company_id"),
        ],
        "dim_area": [*dimension_rules(AREA), unique_rule("area_id_unique", "area_id")],
        "headline_rate": [
            *headline_rules(window),
            not_null_rule("headline_rate_not_null", "rate_bbl_per_day"),
            no_rows_rule(
                "headline_rate_recomputes",
                exceeds_tolerance(reported_rate, expected_rate, 1e-7, expected_rate),
            ),
        ],
        "price_validity": price_rules(),
        "well_valuation": valuation_rules(),
        "valuation_entity_month": [
            unique_rule(
                "entity_value_key_unique", "entity_type", "entity_id", "period"
            ),
            no_rows_rule("entity_value_not_negative", least("oil_usd", "gas_usd") < 0),
        ],
        "dashboard_month": [
            not_null_rule("mart_key_not_null", *PANEL_KEY, "entity_name"),
            all_rows_rule("mart_fluid_accepted", col("fluid").isin(FLUID_NAMES)),
            all_rows_rule(
                "mart_dimension_accepted", col("dimension").isin(*DIMENSIONS)
            ),
        ],
    }


def _build_cross_model_checks(
    models: Mapping[str, DataFrame],
) -> list[tuple[str, DataFrame, list[Rule]]]:
    """Return the checks that run on rows derived from a model or compare two models."""
    fact = models["well_month_fact"]
    mart = models["dashboard_month"]
    totals = level_totals(mart)
    is_match = col("status") == "match"
    hierarchy = reconcile_hierarchy(totals, totals)
    headline = reconcile_rollup(models["headline_rate"], fact).dropna(
        subset="rollup_oil_m3"
    )
    suites = [
        ("headline_rate", headline, [all_rows_rule("headline_reconciles", is_match)]),
        (
            "well_month_fact",
            find_name_conflicts(fact),
            [Rule("one_name_per_month", count("*"))],
        ),
        (
            "dashboard_month",
            publication_errors(mart),
            [Rule("mart_is_publishable", count("*"))],
        ),
        (
            "dashboard_month",
            hierarchy,
            [all_rows_rule("mart_levels_reconcile", is_match)],
        ),
    ]
    for dimension in SUB_BASIN_DIMENSIONS:
        name = f"{dimension}_month"
        flagged_rollup = with_orphan_flag(
            models[name], models[f"dim_{dimension}"], f"{dimension}_id"
        )
        rules = [
            unique_rule(f"{name}_key_unique", f"{name}_id"),
            not_null_rule(
                f"{name}_is_identified",
                f"{dimension}_id",
                f"{dimension}_name",
                "period",
            ),
            no_rows_rule(f"{name}_has_dimension", col("is_orphan")),
            all_rows_rule(
                f"{name}_wells_range", col("wells_with_oil") <= col("well_count")
            ),
        ]
        reconciled = reconcile_rollup(models[name], fact)
        suites.append((name, flagged_rollup, rules))
        suites.append(
            (name, reconciled, [all_rows_rule(f"{name}_reconciles", is_match)])
        )
    return suites
