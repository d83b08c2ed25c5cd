"""Test that streaming results match batch results across micro-batch splits and restarts."""

import itertools
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, expr, lit, sequence

from tests.support import (
    settings_with_window,
    ago,
    make_declaration,
    make_download,
    make_download_tables,
    make_df,
    month,
    make_observation,
    options,
    record,
    count_scanned_rows,
    values,
    write_tables,
)
from wellbook.session import MAX_BROADCAST_ROWS
from wellbook.settings import DEFAULTS, Settings
from wellbook.storage import files
from wellbook.storage.table import Table
from wellbook.streaming.declarations import CompanyTotals, FactUpsert
from wellbook.streaming.downloads import FileLanding
from wellbook.streaming.observations import AlertDelivery, ObservationState

_batch_counter = itertools.count()


@contextmanager
def stopping_after(table):
    """Inject a failure right after ``table`` is written and assert that the stream fails."""
    publish = files.publish

    def publish_then_fail(session, staging_path, path):
        publish(session, staging_path, path)
        if f"/{table}/" in path:
            raise OSError("made-up outage")

    with patch.object(files, "publish", publish_then_fail):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            yield


def ingest_batch(create_job, rows, stop_after=None):
    """Write rows to the inbox and process all available input.

    If ``stop_after`` is set, first run an attempt that fails right after writing that table.
    """
    job = create_job()
    inbox = Path(job.folder, "inbox")
    write_tables(inbox / str(next(_batch_counter)), **{job.source: rows})
    if stop_after:
        with stopping_after(stop_after):
            create_job().run(str(inbox))
    job.run(str(inbox))
    return job


def test_late_original_does_not_overwrite_amendment(spark, out):
    def create_job():
        return FactUpsert(spark, DEFAULTS, out)

    amendment = make_declaration(1, prod_pet=1.0, rectificado="t")
    ingest_batch(
        create_job, [amendment, make_declaration(2, prod_pet=2.0), make_declaration(3)]
    )
    late_rows = [
        amendment,
        make_declaration(1, prod_pet=9.0, _sdc_batched_at=ago()),
        make_declaration(2, prod_pet=9.0, rectificado="t", formacion="other"),
        make_declaration(3, periodo=month("2026-09")),
    ]
    job = ingest_batch(create_job, late_rows, stop_after="winners")
    assert values(job.result(), "well_id", "oil_m3") == [(1, 1.0), (2, 2.0)]


@pytest.mark.parametrize("stop_after", ["totals", "winners"])
def test_totals_retract_superseded_rows_exactly_once(spark, out, stop_after):
    def create_job():
        return CompanyTotals(spark, DEFAULTS, out)

    initial_rows = [
        make_declaration(1, prod_pet=0.1),
        make_declaration(2, prod_pet=0.2),
        make_declaration(3, idempresa=""),
    ]
    ingest_batch(create_job, initial_rows)
    updated_rows = [
        make_declaration(1, prod_pet=0.0),
        make_declaration(2, idempresa=None),
        make_declaration(3, idempresa=None),
    ]
    job = ingest_batch(create_job, [*updated_rows, *initial_rows], stop_after)
    assert values(job.result(), "company_id", "row_count", "oil_rows", "oil_m3") == [
        ("C1", 1, 0, 0.0),
        ("__missing__", 2, 2, 20.0),
    ]


def test_totals_are_complete_after_cutoff_advances(spark, out):
    early_rows = [make_declaration(1, "2026-09"), make_declaration(2, "2026-09")]
    assert (
        ingest_batch(lambda: CompanyTotals(spark, DEFAULTS, out), early_rows)
        .result()
        .isEmpty()
    )
    extended_settings = settings_with_window("2023-01", "2026-09")
    job = ingest_batch(
        lambda: CompanyTotals(spark, extended_settings, out),
        [make_declaration(2, "2026-09", prod_pet=1.0)],
    )
    assert values(job.result(), "row_count", "oil_m3") == [(2, 11.0)]


def test_interrupted_backfill_resumes_on_retry(spark, out):
    history_df = make_df(
        "declarations",
        [make_declaration(well % 5, prod_pet=1.0 * well) for well in range(9)],
    )
    with stopping_after("totals"):
        CompanyTotals(spark, DEFAULTS, out).backfill(history_df)
    job = CompanyTotals(spark, DEFAULTS, out)
    assert values(job.backfill(history_df), "row_count", "oil_m3") == [(5, 30.0)]
    assert job.totals.receipt["batch_id"] == 2


@pytest.mark.parametrize("stop_after", ["rejected", "state"])
def test_duplicate_observations_are_counted_once(spark, out, stop_after):
    def create_job():
        return ObservationState(spark, DEFAULTS, out)

    first_batch = [
        make_observation(ago(days=9)),
        make_observation(ago(days=8)),
        make_observation(ago(), period="2026-11"),
    ]
    second_batch = [make_observation(ago(days=8), "b"), make_observation(ago(days=7))]
    ingest_batch(create_job, first_batch)
    job = ingest_batch(
        create_job, [*second_batch[::-1], *first_batch, *second_batch], stop_after
    )
    columns = ["observed_at", "stable_since", "observations", "rejected"]
    assert values(job.result(), *columns) == [(ago(days=7), ago(days=9), 3, 1)]
    assert values(job.table("rejected").read(), "verdict") == ["conflict", "future"]


def test_repeated_alert_is_not_redelivered(spark, out):
    def create_job():
        return AlertDelivery(spark, DEFAULTS, out)

    observations = [
        make_observation(ago(days=9 - day), content, "2026-08")
        for day, content in enumerate("abab")
    ]
    ingest_batch(create_job, observations[:2], stop_after="delivered")
    job = ingest_batch(create_job, observations[1:], stop_after="delivered")
    assert values(
        job.result(), "before_fingerprint", "after_fingerprint", "observed_at"
    ) == [
        ("a", "b", ago(days=8)),
        ("b", "a", ago(days=7)),
    ]


def test_newer_valid_file_replaces_entire_year(spark, tmp_path, out):
    first = make_download(1, [record(1, 7), record(1, 8)], downloaded_at=ago(days=3))
    newer = make_download(2, [record(2, 8)], downloaded_at=ago(days=2))
    other_feed = make_download(3, [record(3)], feed_id=2)
    older = make_download(4, [record(4)], feed_id=2, downloaded_at=ago(days=4))
    malformed = make_download(5, ["x"])
    data_dir = write_tables(
        tmp_path, **make_download_tables(first, newer, other_feed, older, malformed)
    )

    def create_job():
        return FileLanding(spark, DEFAULTS, out, f"{data_dir}/source_lines.parquet")

    ingest_batch(create_job, [first, other_feed])
    job = ingest_batch(
        create_job, [newer, older, malformed, other_feed], stop_after="landed"
    )
    assert values(job.result(), "file_id", "idpozo") == [(2, 2), (3, 3)]
    assert values(job.table("rejected_files").read(), "file_id") == [5]
    job.compact()
    assert values(job.landed.read(), "file_id") == [2, 3]


def test_live_landing_accepts_files_downloaded_after_startup(spark, tmp_path, out):
    past_settings = Settings(now=datetime(2000, 1, 1, tzinfo=timezone.utc))
    file = make_download(1, [record()], downloaded_at=datetime.now(timezone.utc))
    lines_path = (
        f"{write_tables(tmp_path, **make_download_tables(file))}/source_lines.parquet"
    )
    job = ingest_batch(
        lambda: FileLanding(spark, past_settings, out, lines_path, live=True), [file]
    )
    (landed_at,) = values(job.result(), "_sdc_batched_at")
    assert landed_at > file["downloaded_at"]


def generate_bulk_rows(row, table, **column_exprs):
    """Generate 200,000 copies of a row, overriding columns with SQL expressions of index ``n``."""
    df = make_df(table, [row]).withColumn("n", explode(sequence(lit(0), lit(199_999))))
    return df.withColumns(
        {c: expr(column_exprs[c]).cast(df.schema[c].dataType) for c in column_exprs}
    )


@contextmanager
def state_rows_read():
    """Count the stored rows scanned per table while the context is active."""
    scan, counts = Table._changes, Counter()

    def scan_and_count(table, receipt, near):
        df = scan(table, receipt, near)
        counts[Path(table.path).name] += count_scanned_rows(df, table.path)
        return df

    with patch.object(Table, "_changes", scan_and_count):
        yield counts


def test_small_batch_scans_small_fraction_of_month_state(spark, out):
    def create_job():
        return CompanyTotals(spark, DEFAULTS, out)

    create_job().backfill(
        generate_bulk_rows(
            make_declaration(), "declarations", idpozo="n", idempresa="n div 2"
        ),
        1,
    )
    wells = range(7, 200_000, 20_000)
    amendments = [
        make_declaration(w, idempresa=str(w // 2), prod_pet=1.0) for w in wells
    ]
    with state_rows_read() as counts:
        job = ingest_batch(create_job, amendments)
    assert 10 <= counts["winners"] <= 10_000 and 10 <= counts["totals"] <= 10_000
    assert values(job.result().groupBy("oil_m3").count()) == [
        (11.0, 10),
        (20.0, 99_990),
    ]


@pytest.mark.parametrize("limit, shuffled, shuffles", [(1000, 1000, 1), (999, None, 2)])
def test_sparse_keys_shuffle_only_matching_state_within_broadcast_limit(
    spark, out, capsys, limit, shuffled, shuffles
):
    job = FactUpsert(spark, DEFAULTS, out)
    job.apply(
        job.prepare(
            generate_bulk_rows(
                make_declaration(), "declarations", idpozo="n", prod_gas="sqrt(n)"
            )
        ),
        0,
    )
    amendments = [
        make_declaration(well, prod_pet=1.0) for well in range(7, 200_000, 200)
    ]
    batch_df = job.prepare(make_df("declarations", amendments))
    with options({MAX_BROADCAST_ROWS: str(limit)}):
        state_row_count = job.winners.changes_near(
            batch_df.select(*job.winners.key), 1000
        ).count()
        job.successions(batch_df).orderBy(*job.winners.order).explain()
        job.apply(batch_df, 1)
    assert state_row_count == shuffled if shuffled else state_row_count > 100_000
    assert capsys.readouterr().out.count(" Exchange ") == shuffles
    assert values(job.result().groupBy("oil_m3").count()) == [
        (1.0, 1000),
        (10.0, 199_000),
    ]


def test_single_feed_batch_prunes_state_and_does_not_scan_delivered_alerts(spark, out):
    def create_job():
        return AlertDelivery(spark, DEFAULTS, out)

    first = make_observation(ago(days=9), duplicate_rows=1)
    create_job().backfill(
        generate_bulk_rows(
            first, "source_observations", feed_id="n", observation_id="-n"
        ),
        1,
    )
    overrides = {"feed_id": 777, "duplicate_rows": 1}
    observations = [
        make_observation(ago(days=8), "a", **overrides),
        make_observation(ago(days=7), "b", **overrides),
    ]
    with state_rows_read() as counts:
        job = ingest_batch(create_job, observations)
    assert counts.keys() == {"state"} and 1 <= counts["state"] <= 1000
    assert values(job.result().groupBy("after_fingerprint").count()) == [
        ("a", 400_000),
        ("b", 1),
    ]
    assert not spark.streams.active


def test_skips_alerts_delivered_before_stream_start(spark, out):
    observations = [
        make_observation(ago(days=9 - day), content, "2026-08")
        for day, content in enumerate("abab")
    ]
    previous_job = ingest_batch(
        lambda: AlertDelivery(spark, DEFAULTS, f"{out}/earlier"), observations[:2]
    )
    Table(spark, f"{out}/delivered").replace(previous_job.result())
    job = ingest_batch(
        lambda: AlertDelivery(spark, DEFAULTS, out),
        observations[1:],
        stop_after="raised",
    )
    assert values(job.result(), "observed_at") == [ago(days=8), ago(days=7)]


def test_live_stream_delivers_each_batch_before_processing_next(spark, out):
    observations = [
        make_observation(ago(days=9 - day), content, "2026-08")
        for day, content in enumerate("abab")
    ]
    job = AlertDelivery(spark, DEFAULTS, out)
    inbox = write_tables(Path(out, "inbox"))
    stream = job.start(inbox, processingTime="100 milliseconds")
    try:
        for batch_number, batch in enumerate(
            [observations[:2], observations[2:]], start=1
        ):
            staging_path = write_tables(Path(out, "draft"), source_observations=batch)
            files.publish(spark, staging_path, f"{inbox}/{batch_number}")
            while not job.state.has_batch(batch_number - 1):
                stream.processAllAvailable()
            assert job.result().count() == batch_number
    finally:
        for query in spark.streams.active:
            query.stop()


def test_late_file_does_not_read_lines_of_intervening_files(spark, tmp_path, out):
    history = [
        make_download(file_id, [record()], feed_id=file_id)
        for file_id in (1, 500, 999, 1000)
    ]
    lines_path = f"{write_tables(tmp_path, **make_download_tables(*history))}/source_lines.parquet"
    job = FileLanding(spark, DEFAULTS, out, lines_path)
    batch_df = job.prepare(make_df("source_files", [history[0], *history[2:]]))
    assert set(values(job._downloads_of(batch_df).lines, "file_id")) == {1, 999, 1000}
