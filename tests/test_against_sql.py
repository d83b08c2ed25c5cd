"""Test that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_tables_equal, run_sql
from tests.support import options, write_tables
from wellbook.catalog import QUERIES, has_sql, load_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# One query for each parser and each family of models.
SAMPLE_DATA_QUERIES = """
    history_landing csv_record_rejects price_page_quotes area_month dashboard_month
    raw_history_gate apply_transfers anchor_containment source_monitor_run readiness_events
    restatement_audit well_turnover
""".split()

# Queries that use a different code path when a group or a lookup table is large.
DUAL_PATH_QUERIES = """
    dashboard_month ranking_filter_sort csv_record_rejects duplicate_keys loaded_lineage_check
    area_lineage observation_verdicts readiness_events source_monitor_run stream_company_month
""".split()


def assert_matches_sql(spark, name, data_dir):
    """Assert that a query matches its reference SQL, and return the number of rows compared."""
    expected = run_sql(load_sql(name), data_dir)
    assert_tables_equal(QUERIES[name](spark, data_dir).toArrow(), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_default_time_zone(spark, awkward_dir, name):
    with options({"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert assert_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name", ["candidate_run", "column_constraints", "stream_company_month"]
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_matches_sql(
        spark,
        name,
        write_tables(tmp_path, **dict.fromkeys(generate_edge_case_tables(seed=1), [])),
    )
