"""Run any job or report from the command line: ``python -m fieldlore <job> --input <folder>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fieldlore.plans import (
    attachments,
    audit,
    crosswalk,
    exchange,
    harvest,
    learning,
    master,
    nightly,
    patches,
    previews,
    quality,
    remote,
    reuse,
    stewards,
    submissions,
)
from fieldlore.scratch import scratch_scope
from fieldlore.session import build_session
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.sources.tables import read_table_stream
from fieldlore.sources.transport import HttpTableService, HttpTransport, TableService
from fieldlore.streaming import jobs as streams

log = logging.getLogger(__name__)

_MODULES = (
    nightly,
    harvest,
    master,
    previews,
    attachments,
    submissions,
    stewards,
    crosswalk,
    patches,
    exchange,
    remote,
    audit,
    quality,
    reuse,
    learning,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:3]
    == ["spark", "input_dir", "settings"]
}

# argparse settings for job-specific options, by type annotation. Other types are parsed as JSON.
_OPTION_FORMS = {
    str: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    DataFrame: {
        "metavar": "FOLDER",
        "help": "folder in which this table's Parquet files arrive",
    },
    TableService: {"metavar": "URL", "help": "address of the remote table"},
}


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [option for option in parameters if option.kind is option.KEYWORD_ONLY]


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--input",
        required=True,
        help="folder of the input tables, each as <name>.parquet",
    )
    add("--output", help="folder of the stored tables; without one, nothing is kept")
    add("--host", default=DEFAULTS.host, help="host name of the portal")
    add("--form-host", default=DEFAULTS.form_host, help="host name of the form service")
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run; by default, now",
    )
    add(
        "--live",
        action="store_true",
        help="request documents and files from the services",
    )
    add(
        "--headers",
        type=Path,
        help="JSON file that maps each host name to its request headers",
    )
    add("--connections", type=int, help="the most tasks that talk to a service at once")
    add(
        "--requests-per-second",
        type=float,
        help="the most requests of all tasks together",
    )
    add("--buckets", type=int, help="store the master in so many buckets; 0 for none")
    add(
        "--max-deleted-share",
        type=float,
        default=DEFAULTS.max_deleted_share,
        help="fail rather than delete a larger share of the master's fields",
    )
    add(
        "--result",
        metavar="FOLDER",
        help="write the returned rows to this new Parquet folder",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print so many of the returned rows",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(
        "fieldlore", description="Keep a catalog's data dictionary."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            parents=[_build_common_parser()],
            help=doc.splitlines()[0],
            description=doc,
        )
        for option in _get_job_options(job):
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=option.default is option.empty,
                default=option.default,
                **_OPTION_FORMS.get(
                    option.annotation, {"type": json.loads, "metavar": "JSON"}
                ),
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments and return its result."""
    transport = HttpTransport(
        json.loads(args.headers.read_text()) if args.headers else {}
    )
    settings = Settings(
        output_dir=args.output,
        host=args.host,
        form_host=args.form_host,
        run_time=args.run_time or datetime.now(UTC).replace(microsecond=0),
        transport=transport if args.live else None,
        connections=args.connections,
        requests_per_second=args.requests_per_second,
        buckets=args.buckets,
        max_deleted_share=args.max_deleted_share,
    )

    def resolve_option(option: inspect.Parameter) -> Any:
        value = getattr(args, option.name)
        if option.annotation is DataFrame:
            return read_table_stream(spark, value, option.name)
        return (
            HttpTableService(value, transport)
            if option.annotation is TableService
            else value
        )

    job = JOBS[args.job]
    log.info("%s starts with the run time %s", args.job, settings.run_time.isoformat())
    options = {option.name: resolve_option(option) for option in _get_job_options(job)}
    return job(spark, args.input, settings, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, show or write its result, and clean up its scratch tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fieldlore").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result_df = run(spark, args)
        if args.result:
            result_df.write.parquet(args.result)
            result_df = spark.read.schema(result_df.schema).parquet(args.result)
        if args.show:
            result_df.show(args.show)
