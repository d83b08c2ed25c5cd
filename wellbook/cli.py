"""The command line: list and run queries, make and verify releases, and run the streams."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from wellbook.catalog import QUERIES
from wellbook.errors import CheckFailed
from wellbook.plans.release.candidate import ALL_PHASES, PHASES, CandidateRun
from wellbook.plans.release.verification import verify_delivery
from wellbook.session import build_session
from wellbook.settings import DEFAULTS, MonthWindow, Scope, Settings
from wellbook.sources.tables import Tables
from wellbook.storage.table import Table
from wellbook.streaming.declarations import CompanyTotals, FactUpsert
from wellbook.streaming.downloads import FileLanding
from wellbook.streaming.observations import AlertDelivery, ObservationState

STREAMS = {
    "landing": FileLanding,
    "fact": FactUpsert,
    "company-totals": CompanyTotals,
    "observation-state": ObservationState,
    "alerts": AlertDelivery,
}


class _UsageError(Exception):
    """Raised when individually valid options are incompatible with each other."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if a check fails, input is missing or output already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wellbook").setLevel(logging.INFO)
    try:
        return args.command(args)
    except (CheckFailed, FileExistsError, FileNotFoundError) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    except _UsageError as error:
        parser.error(str(error))


def _list_queries(_: argparse.Namespace) -> int:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _describe_query(args: argparse.Namespace) -> int:
    print(inspect.getdoc(QUERIES[args.name]))
    return 0


def _run_query(args: argparse.Namespace) -> int:
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    options = {"settings": _build_settings(args)} if "settings" in query_params else {}
    for flag, parameter, value in (
        ("--out", "out_dir", args.out),
        ("--term", "terms", args.term),
    ):
        if value and parameter not in query_params:
            raise _UsageError(f"{args.name} takes no {flag}")
        if value:
            options[parameter] = value
    result_df = query(_get_session(args), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)
    return 0


def _run_phases(args: argparse.Namespace) -> int:
    settings = _build_settings(args)
    tables = Tables(_get_session(args), args.data)
    baseline_df = Table(tables.spark, args.baseline).read() if args.baseline else None
    options = {"strict": args.strict, "baseline": baseline_df, "with_map": args.map}
    run = CandidateRun(tables, settings, args.out, **options)
    run.run(args.phase)
    for entry in run.report():
        print(f"{entry['phase']:10}{entry['stage']:20}{entry['status']}")
    if args.phase not in (ALL_PHASES, PHASES[-1]):
        return 0
    manifest = run.release.manifest
    print(
        f"the candidate in {run.release.folder} is {manifest['status']}: {manifest['findings']}"
    )
    return int(manifest["status"] != "passing")


def _verify(args: argparse.Namespace) -> int:
    result = verify_delivery(
        _get_session(args), f"{args.folder}/release", f"{args.folder}/delivery"
    )
    if args.report:
        result.findings.write.json(args.report)
    result.assets.orderBy("asset").show(truncate=False)
    if not result.findings.isEmpty():
        result.findings.orderBy("asset", "path").show(truncate=False)
    return int(not result.assets.filter("not verified").isEmpty())


def _run_stream(args: argparse.Namespace) -> int:
    if (args.job == "landing") != bool(args.lines):
        raise _UsageError("--lines goes with the landing stream, and with no other")
    settings = _build_settings(args)
    landing_options = (
        {"lines_path": args.lines, "live": bool(args.every)} if args.lines else {}
    )
    job = STREAMS[args.job](_get_session(args), settings, args.out, **landing_options)
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else {}
    job.run(args.inbox, **trigger)
    return 0


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _build_settings(args: argparse.Namespace) -> Settings:
    try:
        window = MonthWindow(args.start, args.cutoff)
    except ValueError as error:
        raise _UsageError(error) from error
    return Settings(
        scope=Scope(args.formation, args.resource_type), window=window, now=args.now
    )


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _parse_timestamp(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_option = common_parser.add_argument
    window = DEFAULTS.window
    add_option(
        "--start",
        type=_month,
        default=window.start,
        help="first accepted month, YYYY-MM",
    )
    add_option(
        "--cutoff",
        type=_month,
        default=window.cutoff,
        help="last accepted month, YYYY-MM",
    )
    add_option(
        "--now",
        type=_parse_timestamp,
        default=DEFAULTS.now,
        help="run time in ISO format, or 'now'",
    )
    add_option(
        "--formation", default=DEFAULTS.scope.formation, help="formation in scope"
    )
    add_option(
        "--resource-type",
        default=DEFAULTS.scope.resource_type,
        help="resource type in scope",
    )
    add_option("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(prog="wellbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    describe_parser = subparsers.add_parser("describe", help="explain one query")
    describe_parser.set_defaults(command=_describe_query)
    describe_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see 'wellbook list'"
    )

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run one query or job"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see 'wellbook list'"
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--out", help="where a job keeps its output; by default, in scratch"
    )
    query_parser.add_argument(
        "--save", help="new folder for the result as Parquet, instead of showing it"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to show"
    )
    query_parser.add_argument(
        "--term", action="append", help="what entity_search looks for; repeatable"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="make a candidate release"
    )
    run_parser.set_defaults(command=_run_phases)
    run_parser.add_argument("phase", choices=[*PHASES, ALL_PHASES])
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--out", required=True, help="the run's folder; new for 'prepare' and 'all'"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop at a failed gate or model test"
    )
    run_parser.add_argument(
        "--map", action="store_true", help="add the map of the areas to the release"
    )
    run_parser.add_argument(
        "--baseline", help="stored mart or revised baseline that must not change"
    )

    verify_parser = subparsers.add_parser(
        "verify", help="check a delivered release against its manifest"
    )
    verify_parser.set_defaults(command=_verify)
    verify_parser.add_argument(
        "folder", help="the folder that holds 'release' and 'delivery'"
    )
    verify_parser.add_argument(
        "--report", help="new folder for all findings, as JSON lines"
    )
    verify_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="start or resume a stream"
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--out", required=True, help="folder of the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--lines", help="path of the source_lines table, for 'landing'"
    )
    stream_parser.add_argument(
        "--every", type=int, help="keep running, looking every so many seconds"
    )
    return parser
