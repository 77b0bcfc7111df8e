"""Command-line interface: ``python -m roomtide JOB --data-dir DIR [--store-dir DIR] [options]``.

Each job is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any, get_args, get_origin

from roomtide.catalog import Job, get_jobs
from roomtide.session import build_session
from roomtide.sources.csv_files import write_csv


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
}


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        options = {"type": _CONVERTERS.get(get_args(param_type)[0], str), "nargs": "+"}
    else:
        options = {"type": _CONVERTERS.get(param_type, str)}
    if parameter.default is parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, defaulting to all jobs in the catalog."""
    parser = argparse.ArgumentParser(
        prog="roomtide", description="Run one of Roomtide's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--output-format", choices=("parquet", "json", "csv"), default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    parser = build_parser(offered)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    try:
        result_df = args.job(build_session(), **job_kwargs)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"roomtide: {error}\n")
    if not args.output:
        result_df.show(truncate=60)
    elif args.output_format == "csv":
        write_csv(result_df, args.output)
    else:
        result_df.write.format(args.output_format).save(args.output)
