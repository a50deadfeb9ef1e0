"""Command-line interface with subcommands for the daily job and every other registered job."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from firmroll.jobs import JOBS, Job, get_job_description
from firmroll.operators import monitoring
from firmroll.plans.daily import DailyJob
from firmroll.plans.journal import Delivery
from firmroll.plans.refresh import refresh_ages
from firmroll.session import build_session
from firmroll.sources.databases import DEFAULT_DATABASE, Catalog, Jdbc, Target
from firmroll.sources.parquet import write_layer
from firmroll.sources.snapshots import Snapshot
from firmroll.sources.storage import join, list_names, output_path

# Maps a job parameter's type annotation to its argparse converter.
_ARGUMENT_CONVERTERS = {int: int, str: str, str | None: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmroll").setLevel(logging.INFO)
    options.action(build_session(f"firmroll {options.command}"), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "firmroll", description="Load and analyse a company registry."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    daily = subparsers.add_parser(
        "daily", help="Run the daily job on the given folders or tables."
    )
    resume = subparsers.add_parser(
        "resume", help="Go on with the last run where it stopped."
    )
    for subparser in (daily, resume):
        _add_run_options(subparser)
    _add_delivery_options(daily)
    refresh = subparsers.add_parser(
        "refresh", help="Bring stored gold and its reports up to a day."
    )
    refresh.set_defaults(action=_run_refresh_ages)
    refresh.add_argument("--day", type=date.fromisoformat, help="default: today")
    _add_target_options(refresh)
    superseded = subparsers.add_parser(
        "superseded", help="List what earlier runs left behind."
    )
    superseded.set_defaults(action=_list_superseded)
    for subparser in (refresh, superseded):
        subparser.add_argument(
            "--output-dir", required=True, help="where the results are stored"
        )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=get_job_description(job), description=inspect.getdoc(job)
        )
        _add_job_options(subparser, job)
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    parser.set_defaults(action=_run_daily)
    parser.add_argument(
        "--output-dir", required=True, help="for layers, reports and the journal"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on unreadable opening dates"
    )
    _add_target_options(parser)


def _add_delivery_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("input")
    group.add_argument("--csv-dir", help="folder of CSV files")
    group.add_argument("--lines-table", help="Parquet table of the lines of CSV files")
    group.add_argument("--zip-dir", help="folder of ZIP archives")
    group.add_argument("--archives-table", help="Parquet table of ZIP archives")
    group.add_argument(
        "--feed", default=Delivery.feed, help="name of the feed in the journal"
    )
    group.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="count ages up to this day",
    )


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    parser.set_defaults(action=_run_job)
    parser.add_argument(
        "--tables-dir", required=True, help="folder of the input tables"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="also store the result as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    for name, parameter in _get_optional_parameters(job).items():
        if name == "target":
            _add_target_options(parser)
            continue
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=_ARGUMENT_CONVERTERS[parameter.annotation],
            default=date.today() if name == "as_of" else parameter.default,
            help="default: %(default)s",
        )


def _add_target_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("publishing")
    group.add_argument(
        "--database", help=f"in Spark's catalog; default: {DEFAULT_DATABASE}"
    )
    group.add_argument(
        "--copy-layers", action="store_true", help="give tables their own files"
    )
    group.add_argument("--jdbc-url", help="publish to this relational database instead")
    group.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    job = DailyJob(
        spark, options.output_dir, _resolve_target(spark, options), options.strict
    )
    if options.command == "resume":
        run = job.resume()
    else:
        sources = Delivery(
            *(getattr(options, field.name) for field in fields(Delivery))
        )
        run = job.run(sources, options.day)
    monitoring.compute_stage_progress(run.measurements()).orderBy("stage_no").show(
        truncate=False
    )


def _run_refresh_ages(spark: SparkSession, options: Namespace) -> None:
    refresh_ages(
        spark, options.output_dir, options.day, _resolve_target(spark, options)
    ).show()


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    folders = DailyJob(spark, options.output_dir).superseded_folders()
    for name in list_names(spark, options.output_dir):
        folders += Snapshot(spark, join(options.output_dir, name)).unused_folders()
    for folder in folders:
        print(folder)


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job = JOBS[options.command]
    job_kwargs = {
        name: (
            _resolve_target(spark, options)
            if name == "target"
            else getattr(options, name)
        )
        for name in _get_optional_parameters(job)
    }
    result_df = job(spark, options.tables_dir, **job_kwargs)
    if options.save:
        result_df = write_layer(result_df, options.save).rows
    if options.show:
        result_df.show(options.show, truncate=False)


def _resolve_target(spark: SparkSession, options: Namespace) -> Target | None:
    """Build the publish target from the options; None defers to the job or its journal."""
    if options.jdbc_url:
        jdbc_options = (
            json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
        )
        return Jdbc(
            options.jdbc_url, {key: str(value) for key, value in jdbc_options.items()}
        )
    if not options.database and not options.copy_layers:
        return None
    copies_dir = output_path(spark, options.output_dir, "tables", "copies")
    return Catalog(
        copies_dir, options.database or DEFAULT_DATABASE, options.copy_layers
    )


def _get_optional_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.default is not param.empty
    }
