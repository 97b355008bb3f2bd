"""Command-line interface: ``python -m blocktally`` or ``spark-submit blocktally/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from blocktally.catalog import JOBS, Job
from blocktally.errors import LedgerError
from blocktally.ledger import Source
from blocktally.plans.reports import REPORTS, Request, report_run
from blocktally.session import build_session
from blocktally.sinks.files import export_parquet, first_lines, parse_format
from blocktally.sinks.retention import find_obsolete_paths
from blocktally.sources import JdbcSource
from blocktally.storage import job_folder


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, or return the current UTC time for ``now``."""
    return datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)


_OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: instant,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.action(spark, options)
    except LedgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    request = Request(tuple(options.dates), options.days, options.account)
    reports = options.reports or tuple(REPORTS)
    manifest_df = report_run(
        spark,
        _build_source(options),
        options.target,
        reports,
        request=None if request == Request() else request,
        output_format=options.format,
        strict=options.strict,
    )
    if options.show:
        for report in reports:
            report_dir = job_folder(spark, options.target, "report_run") / report
            format_dir = report_dir / parse_format(options.format)
            print(
                "\n".join(
                    first_lines(
                        format_dir if format_dir.exists() else report_dir / "json",
                        options.show,
                    )
                )
            )
    manifest_df.show(truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and show its result, exporting it to Parquet unless the job takes ``target`` and writes it itself."""
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in job_params and name != "source"
    }
    result_df = job(spark, _build_source(options), **job_kwargs)
    if "target" not in job_params:
        result_df = export_parquet(
            result_df, job_folder(spark, options.target, options.job) / "table"
        )
    result_df.show(truncate=False)


def _print_superseded_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    for job in JOBS:
        for path in find_obsolete_paths(job_folder(spark, options.target, job)):
            print(path)


def _build_source(options: argparse.Namespace) -> Source:
    if options.jdbc_options is None:
        return options.source
    try:
        lines = [
            line.strip()
            for line in options.jdbc_options.read_text(encoding="utf-8").splitlines()
        ]
    except OSError as error:
        raise LedgerError(
            f"{options.jdbc_options} cannot be read: {error.strerror}"
        ) from error
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return JdbcSource.at(
        options.source, {name.strip(): value.strip() for name, _, value in pairs}
    )


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    database_url = os.environ.get("DATABASE_URL")
    io_parser.add_argument(
        "--source",
        default=database_url,
        required=not database_url,
        help="a folder of Parquet tables, or a jdbc: or postgres:// URL; default: $DATABASE_URL",
    )
    io_parser.add_argument(
        "--target", required=True, help="the folder under which output is written"
    )
    io_parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="lines of name=value, such as a password",
    )

    parser = argparse.ArgumentParser(
        prog="blocktally", description="Reports and analytics over a token ledger."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all jobs")

    report = commands.add_parser(
        "report",
        parents=[io_parser],
        help="write standard reports and print their manifest",
    )
    report.set_defaults(action=_run_report)
    report.add_argument(
        "reports",
        nargs="*",
        metavar="REPORT",
        help=f"any of {', '.join(REPORTS)}; default all",
    )
    report.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        default=[],
        help="answer for these UTC dates",
    )
    report.add_argument(
        "--days",
        type=int,
        help="the length of the window from each date; negative looks back",
    )
    report.add_argument("--account", help="the wallet, for account_rewards and balance")
    report.add_argument(
        "--format",
        help="json (default) or csv, for account_rewards, supply and balance",
    )
    report.add_argument(
        "--strict",
        action="store_true",
        help="fail where a report would otherwise give nulls",
    )
    report.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="LINES",
        help="also print so many lines of each report",
    )

    superseded = commands.add_parser(
        "superseded",
        help="list the folders that reruns and later batches have replaced",
    )
    superseded.set_defaults(action=_print_superseded_paths)
    superseded.add_argument(
        "--target", required=True, help="the folder under which output was written"
    )

    run = commands.add_parser(
        "run", help="run any job, store its result and print the first rows"
    )
    run.set_defaults(action=_run_job)
    job_parsers = run.add_subparsers(
        dest="job", required=True, metavar="JOB", help="a name from the list command"
    )
    for name, job in JOBS.items():
        _add_job_options(
            job_parsers.add_parser(
                name, parents=[io_parser], description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each keyword-only job parameter that has a default and a supported type."""
    type_hints = get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        param_type = (
            get_args(type_hints[name])[0]
            if isinstance(type_hints[name], UnionType)
            else type_hints[name]
        )
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif get_origin(param_type) is Sequence:
            parser.add_argument(
                flag,
                nargs="+",
                type=_OPTION_PARSERS[get_args(param_type)[0]],
                default=default,
            )
        elif param_type in _OPTION_PARSERS:
            parser.add_argument(
                flag,
                type=_OPTION_PARSERS[param_type],
                default=default,
                help="default: %(default)s",
            )
