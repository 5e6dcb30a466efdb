"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from cardmill.jobs import Job, find_jobs, summary
from cardmill.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    option_type = (typing.get_args(annotation) or [annotation])[0]
    if dataclasses.is_dataclass(option_type):
        for field in dataclasses.fields(option_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(
            flag,
            type=_PARSERS.get(option_type, option_type),
            default=default,
            help=help_text,
        )


def _get_option_value(
    parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    option_type = parameter.annotation
    if dataclasses.is_dataclass(option_type):
        return option_type(
            **{
                field.name: getattr(options, field.name)
                for field in dataclasses.fields(option_type)
            }
        )
    return getattr(options, parameter.name)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to the card platform's jobs."""
    parser = argparse.ArgumentParser(
        prog="cardmill", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_dir",
            nargs="+",
            help="folders of tables; later ones override earlier ones",
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the job's result; without it, some rows are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified in ``argv`` and write or show its result."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardmill").setLevel(logging.INFO)
    job = options.job
    job_kwargs = {
        parameter.name: _get_option_value(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    spark = SparkSession.getActiveSession() or build_session(f"cardmill {job.__name__}")
    result = job(spark, options.input_dir, **job_kwargs)
    if options.result_dir:
        result.write.parquet(options.result_dir)
    else:
        result.show()
