"""Tests for fingerprints, observation verdicts, readiness and persisted monitor state."""

from datetime import datetime, timezone
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_tables_equal, run_sql
from tests.support import (
    ago,
    make_download,
    make_download_tables,
    make_df,
    month,
    make_observation,
    page,
    record,
    tables,
    values,
)
from wellbook.catalog import load_sql
from wellbook.plans.ingest.review import Downloads
from wellbook.plans.monitor import events, profiles, queries, readiness, summaries
from wellbook.plans.monitor.observations import judge
from wellbook.plans.monitor.run import SourceMonitor
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.price_html import get_valid_pages
from wellbook.storage.table import Table


def make_price_pages_through_september():
    pages = [
        page(page_id, product, ["2.00"] * 9, retrieved_at=ago(days=30))
        for page_id, product in enumerate(("oil", "gas"))
    ]
    return get_valid_pages(make_df("price_pages", pages))


def evaluate_observations(*observations, settings=DEFAULTS):
    return judge(make_df("source_observations", observations), settings)


def make_accepted_history(feed_id=1):
    return [
        make_observation(ago(days=30), period=f"2026-0{n}", feed_id=feed_id)
        for n in (6, 7, 8)
    ]


def make_multi_month_download(file_id, days_ago, july_oil=10, **fields):
    records = [
        record(1, mes, prod_pet=july_oil if mes == 7 else 10) for mes in (6, 7, 8, 9)
    ]
    return make_download(file_id, records, downloaded_at=ago(days=days_ago), **fields)


def make_file_tables(*files):
    inputs = tables(**make_download_tables(*files))
    return inputs["source_files"], inputs["source_lines"]


def test_fingerprint_detects_content_changes_and_ignores_formatting():
    first = record(1, tef="0", fechaingreso="2026-09-01")
    second = record(2, formacion="")
    reformatted = record(
        "1.00", tef="-0", fechaingreso="2026-08-31T21:00:00-03:00", idusuario=5
    )
    versions = [
        ([first, second], None, None),
        ([second, reformatted], False, False),
        ([first, second, second], True, False),
        ([first.replace("C1", "C2"), second, second], True, True),
        ([record(1, mes=7)], True, True),
        ([record(2, mes=7)], False, False),
    ]
    files = [
        make_download(file_id, records)
        for file_id, (records, _, _) in enumerate(versions)
    ]
    profiles_df = profiles.profile_downloads(
        Downloads(*make_file_tables(*files), DEFAULTS)
    ).months
    august_df = profiles.with_changes(
        profiles.add_missing_month_profiles(profiles_df)
    ).filter("month(period) = 8")
    assert values(august_df, "file_id", "changed", "scope_changed") == [
        (file_id, *changes) for file_id, (_, *changes) in enumerate(versions)
    ]


def test_fingerprint_changes_match_sorted_record_comparison(spark, sample_dir):
    columns = ["file_id", "period", "changed", "scope_changed"]
    actual_df = queries.period_fingerprints(spark, sample_dir).select(*columns)
    assert_tables_equal(
        actual_df.toArrow(),
        run_sql(load_sql("month_changes"), sample_dir).select(columns),
    )


def test_only_newer_observations_update_state():
    cases = [
        (make_observation(ago(days=-1), received_at=ago()), "future", 0),
        (make_observation(ago(days=9)), "first", 1),
        (make_observation(ago(days=9)), "replay", 1),
        (make_observation(ago(days=9), "b"), "conflict", 1),
        (make_observation(ago(days=7)), "confirmed", 2),
        (make_observation(ago(days=8), "b"), "backward", 2),
        (make_observation(ago(days=6), "b"), "changed", 1),
        (make_observation(ago(days=5)), "changed", 1),
    ]
    verdicts_df = evaluate_observations(*[row for row, _, _ in reversed(cases)])
    actual = values(verdicts_df, "observation_id", "verdict", "observations")
    assert actual == [
        (row["observation_id"], verdict, count) for row, verdict, count in cases
    ]


def test_readiness_lists_all_blocking_reasons():
    overrides_by_reasons = {
        "": {"row_count": 98, "oil_m3": 2000},
        "coverage_oil_wells,volume_outlier_gas_km3": {"oil_wells": 97, "gas_km3": 499},
        "duplicate_well_month,stability_not_established": {
            "duplicate_rows": 1,
            "fingerprint": "b",
        },
    }
    observations = [make_observation(ago(days=2), feed_id=9)]
    for feed_id, overrides in enumerate(overrides_by_reasons.values()):
        observations += make_accepted_history(feed_id)
        for revised_period in ("2026-07", "2026-08"):
            observations.append(
                make_observation(
                    ago(days=4), "b", revised_period, feed_id=feed_id, row_count=900
                )
            )
        observations.append(make_observation(ago(hours=84), feed_id=feed_id))
        observations.append(
            make_observation(ago(hours=36), feed_id=feed_id, **overrides)
        )
    readiness_df = readiness.period_readiness(
        evaluate_observations(*observations),
        make_price_pages_through_september(),
        DEFAULTS,
    )
    assert [reasons for _, reasons in values(readiness_df, "feed_id", "reasons")] == [
        *overrides_by_reasons,
        "insufficient_accepted_reference,observation_not_fresh,stability_not_established",
    ]


@pytest.mark.parametrize(("hour", "reasons"), [(1, "month_not_elapsed"), (3, "")])
def test_month_end_uses_business_time_zone(hour, reasons):
    settings = Settings(now=datetime(2026, 10, 1, hour, tzinfo=timezone.utc))
    verdicts_df = evaluate_observations(
        *make_accepted_history(),
        make_observation(ago(days=20)),
        make_observation(settings.now),
    )
    readiness_df = readiness.period_readiness(
        verdicts_df, make_price_pages_through_september(), settings
    )
    assert values(readiness_df, "reasons") == [reasons]


def test_price_events_are_emitted_only_for_revised_or_missing_quotes():
    pages = [
        page(1, "oil", ["3.00", "3.00", "NA"], retrieved_at=ago(days=3)),
        page(2, "oil", ["spoilt"], retrieved_at=ago(days=2)),
        page(3, "gas", ["9.00"], retrieved_at=ago(days=2)),
        page(4, "oil", ["4.00", "NA", "3.00"]),
    ]
    revisions_df = events.price_revisions(
        get_valid_pages(make_df("price_pages", pages)), DEFAULTS.window
    )
    assert values(
        revisions_df, "period", "previous_page_id", "kind", "price_after"
    ) == [
        (month("2026-01"), 1, "accepted_price_revised", 4.0),
        (month("2026-02"), 1, "accepted_price_missing", None),
    ]


def test_monitor_persists_state_and_deduplicates_alerts_across_runs(spark, tmp_path):
    history = [
        make_multi_month_download(1, 4),
        make_multi_month_download(2, 1, july_oil=11),
        make_multi_month_download(3, 0, claimed_sha256=""),
    ]

    def run_monitor(folder, files):
        monitor = SourceMonitor(spark, DEFAULTS, str(tmp_path / folder))
        state_df = monitor.run(
            *make_file_tables(*files), make_price_pages_through_september()
        )
        return values(state_df), values(monitor.events.read(), "kind")

    state, alerts = run_monitor("stepwise", history[:2])
    assert state[-1][-2:] == ("ready_for_review", "")
    assert alerts == [
        "accepted_month_revised",
        "month_ready_for_review",
        "new_month_observed",
    ]

    state_after_failure, alerts_after_failure = run_monitor("stepwise", history[2:])
    assert state_after_failure[-1] == (
        *state[-1][:-2],
        "observing",
        "source_observation_failed",
    )
    assert alerts_after_failure == sorted(
        [*alerts, "month_readiness_withdrawn", "source_observation_failed"]
    )
    assert run_monitor("stepwise", history) == (
        state_after_failure,
        alerts_after_failure,
    )
    assert run_monitor("at-once", history)[0] == state_after_failure


def test_event_lookup_is_limited_to_feeds_with_new_files_after_failed_run(spark, out):
    history = [
        make_multi_month_download(1, 4),
        make_multi_month_download(2, 4, feed_id=2),
        make_multi_month_download(3, 3, july_oil=11, feed_id=2),
    ]

    def run_monitor(files):
        monitor = SourceMonitor(spark, DEFAULTS, out)
        monitor.run(*make_file_tables(*files), make_price_pages_through_september())
        return monitor.events.read()

    run_monitor(history[:2])
    with patch.object(events, "deliver_once", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_monitor(history)
    with patch.object(events, "near_keys", wraps=events.near_keys) as near_keys_spy:
        events_df = run_monitor(history)
    assert set(values(near_keys_spy.call_args.args[0], "feed_id")) == {2}
    assert values(events_df, "feed_id", "kind") == [
        (1, "new_month_observed"),
        (2, "accepted_month_revised"),
        (2, "new_month_observed"),
    ]


def test_older_profiles_are_reprocessed_only_for_years_with_late_arriving_downloads(
    spark, tmp_path
):
    records_without_june = [record(1, mes) for mes in (7, 8, 9)]
    batches = [
        [
            *[
                make_multi_month_download(file_id, 6 - file_id / 6)
                for file_id in range(1, 7)
            ],
            make_multi_month_download(7, 2, feed_id=2),
        ],
        [
            make_multi_month_download(8, 5),
            make_multi_month_download(9, 4, july_oil=11),
            make_multi_month_download(10, 4, july_oil=12),
        ],
        [
            make_download(11, records_without_june, downloaded_at=ago(days=1)),
            make_multi_month_download(12, 3, 11, feed_id=2),
        ],
    ]

    def run_monitor(folder, files):
        monitor = SourceMonitor(spark, DEFAULTS, str(tmp_path / folder))
        with patch.object(
            summaries, "with_changes", wraps=summaries.with_changes
        ) as with_changes_spy:
            state_df = monitor.run(
                *make_file_tables(*files), make_price_pages_through_september()
            )
        processed_file_ids = set(values(with_changes_spy.call_args.args[0], "file_id"))
        return processed_file_ids, (values(state_df), values(monitor.summaries.read()))

    file_ids_per_run, results = zip(
        *[run_monitor("stepwise", files) for files in batches]
    )
    assert file_ids_per_run[1:] == ({6, 8, 9, 10}, {10, 11, 7, 12})
    assert results[-1] == run_monitor("at-once", sum(batches, []))[1]


def test_each_readiness_transition_emits_alert_with_cause(spark, out):
    history = [
        make_multi_month_download(1, 4),
        make_multi_month_download(2, 1),
        make_multi_month_download(3, 0.5, claimed_sha256=""),
        make_multi_month_download(4, 0),
    ]
    for file_count in (2, 3, 4, 4):
        monitor = SourceMonitor(spark, DEFAULTS, out)
        monitor.run(
            *make_file_tables(*history[:file_count]),
            make_price_pages_through_september(),
        )
    transitions_df = monitor.events.read().filter(col("kind").startswith("month_read"))
    assert values(
        transitions_df, "observed_at", "kind", "first_source_id", "cause"
    ) == [
        (ago(days=1), "month_ready_for_review", 2, ""),
        (ago(days=0.5), "month_readiness_withdrawn", 3, "source_observation_failed"),
        (ago(), "month_ready_for_review", 4, ""),
    ]


def test_price_revisions_are_delivered_once(spark, out):
    pages = [
        page(1, "oil", ["3.00", "3.00"], retrieved_at=ago(days=3)),
        page(2, "oil", ["4.50"]),
    ]
    for _ in range(2):
        monitor = SourceMonitor(spark, DEFAULTS, out)
        monitor.run(*make_file_tables(), get_valid_pages(make_df("price_pages", pages)))
    assert values(
        monitor.events.read(), "period", "kind", "first_source_id", "cause"
    ) == [
        (month("2026-01"), "accepted_price_revised", 2, "oil 3.0 to 4.5"),
        (month("2026-02"), "accepted_price_missing", 2, "oil 3.0 to none"),
    ]


def test_bootstrap_seeds_only_verified_feeds(spark, out):
    files = [
        make_multi_month_download(1, 4),
        make_multi_month_download(2, 4, feed_id=2),
        make_multi_month_download(3, 1, july_oil=11, feed_id=2),
    ]
    seeds_df = SourceMonitor(spark, DEFAULTS, out).bootstrap(*make_file_tables(*files))
    unverified_df = seeds_df.filter(col("status") != "verified")
    assert values(unverified_df, "feed_id", "period", "oil_m3") == [
        (2, month("2026-07"), 10.0)
    ]
    assert values(Table(spark, f"{out}/seed").read(), "feed_id") == [1] * 3
    assert values(Table(spark, f"{out}/unverified").read(), "feed_id") == [2] * 3
    with pytest.raises(FileExistsError):
        SourceMonitor(spark, DEFAULTS, out).bootstrap(*make_file_tables(*files))

    state_df = SourceMonitor(spark, DEFAULTS, out).run(
        *make_file_tables(make_multi_month_download(4, 1)),
        make_price_pages_through_september(),
    )
    assert values(state_df, "feed_id", "observations") == [(1, 2)] * 4
