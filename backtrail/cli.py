"""Command-line interface. See ``python -m backtrail --help``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.plans.analysis import RunReport, analyze_table, analyze_text
from backtrail.plans.archive import TieredHistory
from backtrail.plans.backfill import MonthlySnapshots
from backtrail.plans.event_store import EventStore
from backtrail.plans.incremental import LiveLookback
from backtrail.plans.sweep import run_sweep
from backtrail.queries import named_queries
from backtrail.session import build_session
from backtrail.sinks.files import require_absent, write_table
from backtrail.sources.tables import DEFAULT_COLUMNS, EventColumns, usable_events
from backtrail.streaming import ingest, monitors, sessions, users
from backtrail.streaming.feeds import read_feed, read_line_feed

STREAM_JOBS = {
    "lines": (read_line_feed, ingest.ingest_lines),
    "dedup": (read_feed, ingest.drop_resends),
    "anchors": (read_feed, users.track_anchors),
    "lookback": (read_feed, users.track_lookback),
    "type-counts": (read_feed, monitors.count_types_hourly),
    "alerts": (read_feed, monitors.alert_on_trouble),
    "precursors": (read_feed, monitors.pair_churns_with_trouble),
    "sessions": (read_feed, sessions.track_sessions),
    "silences": (read_feed, sessions.track_silences),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("backtrail.models").setLevel(logging.INFO)
    try:
        args.run(args)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"backtrail: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="backtrail",
        description="What did each user do before their latest decision?",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, /, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    text = add_command(
        "text", _analyze_text, input="text files", output="folder for the results"
    )
    text.add_argument(
        "--on-malformed", choices=["quarantine", "fail"], default="quarantine"
    )
    text.add_argument(
        "--time-zone", default="UTC", help="zone of the times (default: UTC)"
    )

    table = add_command(
        "table", _analyze_table, input="Parquet table", output="folder for the results"
    )
    for role, name in vars(DEFAULT_COLUMNS).items():
        table.add_argument(
            f"--{role}-column", default=name, help="(default: %(default)s)"
        )
    for command in (text, table):
        command.add_argument("--partitions", type=int, help="most files per result")

    add_command(
        "sweep",
        _sweep,
        input="event table",
        runs="table of settings",
        output="new folder",
    )
    merge = add_command(
        "merge", _merge, input="delivered events", store="folder of the store"
    )

    update = add_command(
        "update", _update, input="delivered events", output="folder of the results"
    )
    archive = add_command(
        "archive", _archive, input="delivered events", output="folder of both tiers"
    )
    for command in (update, archive):
        command.add_argument(
            "--delivery-no", type=int, required=True, help="must rise with each run"
        )

    backfill = add_command(
        "backfill", _backfill, input="event table", output="folder of snapshots"
    )
    backfill.add_argument(
        "--redo", type=_parse_month, metavar="YYYY-MM", help="replace only this month"
    )

    stream = add_command(
        "stream", _stream, input="folder where files land", output="the job's folder"
    )
    stream.add_argument("--job", choices=STREAM_JOBS, required=True)
    stream.add_argument("--every", help="keep running, for example every '1 minute'")

    for command in (text, table, update, archive, backfill, stream):
        _add_lookback_arguments(command)
    for command in (merge, update, archive, backfill, stream):
        command.add_argument(
            "--export", help="also write the current rows as a plain table here"
        )

    query = add_command(
        "query", _query, name="see the list command", input="folder of tables"
    )
    query.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    add_command("list", _list_queries)
    return parser


def _add_lookback_arguments(parser: argparse.ArgumentParser) -> None:
    help_texts = {
        "interval_seconds": "width of a timeline bucket",
        "interval_count": "buckets 0 to this number plus one are counted",
        "aging_unit_seconds": "the weight's unit of age",
    }
    for name, help_text in help_texts.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=getattr(DEFAULT_PARAMS, name),
            help=f"{help_text} (default: %(default)s)",
        )
    parser.add_argument(
        "--inflection-types",
        default=",".join(DEFAULT_PARAMS.inflection_types),
        help="comma-separated types to look back from (default: %(default)s)",
    )


def _parse_month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def _build_params(args: argparse.Namespace) -> LookbackParams:
    return LookbackParams(
        args.interval_seconds,
        args.interval_count,
        args.inflection_types,
        args.aging_unit_seconds,
    )


def _print_report(report: RunReport) -> None:
    for name, value in report._asdict().items():
        print(f"{name}: {value}")


def _export_if_requested(
    args: argparse.Namespace, read_fn: Callable[[], DataFrame]
) -> None:
    if args.export:
        write_table(read_fn(), args.export)


def _analyze_text(args: argparse.Namespace) -> None:
    """Analyse event text files into two text folders."""
    params = _build_params(args)
    options = {"on_malformed": args.on_malformed, "time_zone": args.time_zone}
    _print_report(
        analyze_text(
            build_session(), args.input, args.output, args.partitions, params, **options
        )
    )


def _analyze_table(args: argparse.Namespace) -> None:
    """Analyse an event table into two Parquet tables."""
    params = _build_params(args)
    columns = EventColumns(
        args.user_column, args.time_column, args.type_column, args.id_column
    )
    events_df = build_session().read.parquet(args.input)
    _print_report(
        analyze_table(events_df, args.output, args.partitions, params, columns=columns)
    )


def _sweep(args: argparse.Namespace) -> None:
    """Analyse an event table once for each row of settings."""
    read_parquet = build_session().read.parquet
    sweep = run_sweep(
        usable_events(read_parquet(args.input)), read_parquet(args.runs), args.output
    )
    print("runs left out:")
    sweep.invalid_runs.select("run_id", "reason").sort("run_id").show(truncate=False)


def _merge(args: argparse.Namespace) -> None:
    """Merge a delivery into the stored history, which keeps one row per event id."""
    spark = build_session()
    store = EventStore(spark, args.store)
    store.merge(spark.read.parquet(args.input))
    _export_if_requested(args, store.read)


def _update(args: argparse.Namespace) -> None:
    """Bring stored counts, weights and timelines up to date with a delivery."""
    params = _build_params(args)
    spark = build_session()
    lookback = LiveLookback(spark, args.output, params)
    lookback.apply(usable_events(spark.read.parquet(args.input)), args.delivery_no)
    _export_if_requested(args, lookback.read)


def _archive(args: argparse.Namespace) -> None:
    """Store a delivery and archive the rows that no look-back needs; --export writes the others."""
    params = _build_params(args)
    spark = build_session()
    history = TieredHistory(spark, args.output, params)
    history.apply(spark.read.parquet(args.input), args.delivery_no)
    _export_if_requested(args, history.live)


def _backfill(args: argparse.Namespace) -> None:
    """Build the month-end snapshots that are missing, or whose month was still open."""
    params = _build_params(args)
    spark = build_session()
    snapshots = MonthlySnapshots(spark, args.output, params)
    events_df = spark.read.parquet(args.input)
    if args.redo:
        snapshots.rebuild(events_df, [args.redo])
    else:
        print(
            "months built:",
            *(f"{month:%Y-%m}" for month in snapshots.backfill(events_df)),
        )
    _export_if_requested(args, snapshots.read)


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job. Without --every it stops once it has caught up."""
    read_stream, build_job = STREAM_JOBS[args.job]
    if (params := _build_params(args)) != DEFAULT_PARAMS:
        if args.job not in ("anchors", "lookback"):
            raise ValueError(f"the {args.job} job takes no look-back settings")
        build_job = partial(build_job, params=params)
    job = build_job(read_stream(build_session(), args.input), args.output)
    if args.every:
        job.run_forever(args.every)
    else:
        job.catch_up()
    _export_if_requested(args, job.read)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a folder that holds <table>.parquet."""
    query = named_queries().get(args.name)
    if query is None:
        raise ValueError(f"there is no query named {args.name!r}; see the list command")
    spark = build_session()
    if args.output is None:
        query(spark, args.input).show(truncate=60)
    else:
        require_absent(spark, args.output)
        write_table(query(spark, args.input), args.output)


def _list_queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")
