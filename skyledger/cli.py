"""Run any job from the command line: ``python -m skyledger JOB --data-dir DIR [options]``."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from typing import Any

from skyledger.catalog import Job, find_jobs
from skyledger.session import build_session
from skyledger.sources.store import Store


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="folder for tables, reports and models"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a job parameter. Strings and numbers are parsed directly, all other types as JSON."""
    option = f"--{parameter.name.replace('_', '-')}"
    converter = next(
        (
            type_
            for type_ in (str, int, float)
            if parameter.annotation in (type_, type_ | None)
        ),
        json.loads,
    )
    if parameter.default is parameter.empty:
        parser.add_argument(option, type=converter, required=True)
    else:
        parser.add_argument(
            option,
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, save its result to ``results/<job>`` in the output directory if given, and show the first rows."""
    jobs = jobs or find_jobs()
    options: dict[str, Any] = vars(build_parser(jobs).parse_args(arguments))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    job, spark = jobs[name], build_session()
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, output_dir=output_dir, **options)
        if accepts_output_dir
        else job(spark, **options)
    )
    if output_dir:
        result = Store(spark, f"{output_dir}/results").write_table(name, result)
    result.show(truncate=40)
