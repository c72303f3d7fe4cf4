"""Command-line interface with one subcommand per scheduled or manually run job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from strikemart.operators.bars import LOOKBACK_DAYS
from strikemart.operators.indicators import RegimeSettings
from strikemart.plans.audit import audit_mart
from strikemart.plans.bar_load import load_bars
from strikemart.plans.briefing import EmptyDashboardError, read_briefing
from strikemart.plans.calendar_load import load_calendar
from strikemart.plans.chain_load import audit_documents, backfill_chain, load_chain
from strikemart.plans.documentation import publish_catalog
from strikemart.plans.marts import build_bar_mart, build_options_mart, read_step_log
from strikemart.plans.modelling import MODELS, apply_model, train_model
from strikemart.plans.recovery import recover_loads
from strikemart.plans.refresh import refresh_snapshot
from strikemart.plans.run import utc_now
from strikemart.plans.scorecard import score_marts
from strikemart.plans.spot_fallback import mend_spots
from strikemart.plans.upkeep import GRACE_PERIOD, compact_tables
from strikemart.queries.index import all_queries
from strikemart.session import get_session
from strikemart.sources import catalog
from strikemart.streaming import bars, documents, quotes

# Jobs that take only a source and a target directory. Reporting jobs also write a report to the
# target and return it.
JOBS = {"load-calendar": load_calendar, "load-chain": load_chain}
REPORTING_JOBS = {
    "backfill-chain": backfill_chain,
    "refresh-snapshot": refresh_snapshot,
    "audit-documents": audit_documents,
    "recover-loads": recover_loads,
}
# Jobs that take the directories of both built marts, then write and return a report.
CROSS_MART_JOBS = {"mend-spots": mend_spots, "catalog": publish_catalog}
STREAMS = {
    stream.name: stream
    for stream in (
        documents.ChainStream,
        documents.LandingMonitor,
        quotes.DailyGexStream,
        quotes.GexAlertStream,
        quotes.FlowAlertStream,
        quotes.MilestoneStream,
        bars.BarFactStream,
        bars.CloseReconciliationStream,
    )
}
_FOLDER_ARG_HELP = {
    "source": "folder of input tables",
    "target": "folder of the stored marts",
}
_OUTPUT_HELP = "new folder for the result as Parquet; default print its first 20 rows"


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    JOBS[args.command](spark, args.source, args.target)


def _run_reporting_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(REPORTING_JOBS[args.command](spark, args.source, args.target), args)


def _run_mart_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        CROSS_MART_JOBS[args.command](spark, args.target, args.bar_mart or args.target),
        args,
    )


def _show_steps(spark: SparkSession, args: argparse.Namespace) -> None:
    steps_df = read_step_log(spark, args.target)
    steps_df.orderBy(steps_df.run_no.desc(), "mart", "step").show(
        args.rows, truncate=60
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    tables_by_path = {
        f"{args.target}/{name}": stream.deltas for name, stream in STREAMS.items()
    }
    tables_by_path[args.target] = [spec for spec in catalog.ALL if spec.atomic]
    compact_tables(spark, tables_by_path, timedelta(hours=args.grace_hours))


def _run_model_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = train_model if args.command == "train" else apply_model
    _write_or_show(job(spark, args.target, args.name, args.start, args.model), args)


def _build_options(spark: SparkSession, args: argparse.Namespace) -> None:
    build_options_mart(spark, args.source, args.target, args.full_refresh)


def _build_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = RegimeSettings(*[getattr(args, name) for name in RegimeSettings._fields])
    build_bar_mart(spark, args.source, args.target, settings)


def _run_data_tests(spark: SparkSession, args: argparse.Namespace) -> None:
    results_df = audit_mart(spark, args.target, args.as_of, args.source)
    results_df.orderBy("table_name", "test_name").show(truncate=False)


def _load_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    result = load_bars(spark, args.source, args.target, args.lookback_days)
    print(f"inserted {result.inserted} bars, {result.total} in total")


def _show_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    scores_df = score_marts(spark, args.source, args.target, args.as_of)
    scores_df.orderBy("mart", "control_class").show(truncate=False)


def _run_briefings(spark: SparkSession, args: argparse.Namespace) -> None:
    briefings_df = read_briefing(spark, args.target, args.as_of)
    if args.output:
        briefings_df.write.json(args.output, ignoreNullFields=False)
    else:
        briefings_df.orderBy("ticker", "position_id").show(
            truncate=False, vertical=True
        )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = STREAMS[args.name](spark, args.source, args.target, args.files_per_batch)
    stream.start(args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    as_of_param = inspect.signature(query).parameters.get("as_of")
    as_of = args.as_of.astimezone(timezone.utc)
    kwargs = (
        {"as_of": as_of.date() if as_of_param.annotation is date else as_of}
        if as_of_param
        else {}
    )
    _write_or_show(query(spark, args.source, **kwargs), args)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "strikemart", description="Option-chain and daily-bar marts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, text: str, handler: Callable | None, *folder_args: str):
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(run=handler)
        for arg_name in folder_args:
            subparser.add_argument(
                f"--{arg_name}", required=True, help=_FOLDER_ARG_HELP[arg_name]
            )
        return subparser

    options_help = _get_doc_summary(build_options_mart)
    options_parser = add_command(
        "options-mart", options_help, _build_options, "source", "target"
    )
    options_parser.add_argument(
        "--full-refresh", action="store_true", help="restate unchanged days too"
    )

    bar_parser = add_command(
        "bar-mart", _get_doc_summary(build_bar_mart), _build_bars, "source", "target"
    )
    for name, default in RegimeSettings._field_defaults.items():
        flag = f"--{name.replace('_', '-')}"
        arg_type = RegimeSettings.__annotations__[name]
        bar_parser.add_argument(
            flag, type=arg_type, default=default, help=f"default {default}"
        )

    test_parser = add_command(
        "test", _get_doc_summary(audit_mart), _run_data_tests, "target"
    )
    test_parser.add_argument(
        "--source", help="folder of input tables, to repeat the builds' tests too"
    )
    test_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=utc_now(),
        help="UTC time; default now",
    )

    for name, job in JOBS.items():
        add_command(name, _get_doc_summary(job), _run_job, "source", "target")

    for name, job in REPORTING_JOBS.items():
        report_parser = add_command(
            name, _get_doc_summary(job), _run_reporting_job, "source", "target"
        )
        report_parser.add_argument("--output", help=_OUTPUT_HELP)

    for name, job in CROSS_MART_JOBS.items():
        cross_mart_parser = add_command(
            name, _get_doc_summary(job), _run_mart_job, "target"
        )
        cross_mart_parser.add_argument(
            "--bar-mart", help="folder of the bar mart; default the target"
        )
        cross_mart_parser.add_argument("--output", help=_OUTPUT_HELP)

    steps_parser = add_command(
        "steps", _get_doc_summary(read_step_log), _show_steps, "target"
    )
    steps_parser.add_argument(
        "--rows", type=int, default=40, help="of the latest runs; default 40"
    )

    compact_parser = add_command(
        "compact", _get_doc_summary(compact_tables), _compact, "target"
    )
    grace_hours = GRACE_PERIOD / timedelta(hours=1)
    compact_parser.add_argument(
        "--grace-hours",
        type=float,
        default=grace_hours,
        help=f"the longest read; default {grace_hours:g}",
    )

    load_parser = add_command(
        "load-bars", _get_doc_summary(load_bars), _load_bars, "source", "target"
    )
    load_parser.add_argument(
        "--lookback-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="for pulls that do not state one",
    )

    score_parser = add_command(
        "scorecard",
        "Publish the built marts' scorecards.",
        _show_scores,
        "source",
        "target",
    )
    score_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=utc_now(),
        help="UTC time; default now",
    )

    briefing_parser = add_command(
        "briefing", "Read each position's daily briefing.", _run_briefings, "target"
    )
    briefing_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="day; default today",
    )
    briefing_parser.add_argument(
        "--output", help="new folder for JSON lines; default print the first 20"
    )

    stream_parser = add_command(
        "stream", "Keep a table current as files land.", _run_stream, "source", "target"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="interval such as '5 minutes'; default catch up and stop"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="default all that are new"
    )

    for name, text in {
        "train": "Fit and store a model.",
        "predict": "Apply a stored one.",
    }.items():
        model_parser = add_command(name, text, _run_model_job, "target")
        model_parser.add_argument("name", choices=MODELS)
        model_parser.add_argument(
            "--model", required=True, help="folder of the stored model"
        )
        model_parser.add_argument(
            "--start",
            required=True,
            type=date.fromisoformat,
            help="first day to score, not learn",
        )
        model_parser.add_argument("--output", help=_OUTPUT_HELP)

    query_parser = add_command(
        "query", "Run a ready-made query on the input tables.", _run_query, "source"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=utc_now(),
        help="UTC time; default now",
    )
    query_parser.add_argument("--output", help=_OUTPUT_HELP)

    add_command("list-queries", "List the ready-made queries.", None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in all_queries().items():
            print(f"{name:28}{_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strikemart").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except EmptyDashboardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
