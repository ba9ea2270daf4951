"""The command line: `python -m tallyworks JOB --data-dir ... --output-dir ...`.

Every public function of the job modules is a command, and its parameters are the options.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tallyworks.plans import maintenance
from tallyworks.plans.businesses import jobs as businesses
from tallyworks.plans.calendar import jobs as calendar
from tallyworks.plans.patients import jobs as patients
from tallyworks.plans.quality import jobs as quality
from tallyworks.plans.retail import jobs as retail
from tallyworks.plans.series import jobs as series
from tallyworks.session import session_builder
from tallyworks.sources.database import Database
from tallyworks.sources.table import Table
from tallyworks.streaming import jobs as streams

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    series, retail, businesses, patients, calendar, quality, streams, maintenance
)

# Read secrets from environment variables to keep them out of process listings and shell history.
API_KEY_ENV_VAR = "FRED_API_KEY"
DATABASE_ENV_VARS = {
    "user": "TALLYWORKS_DATABASE_USER",
    "password": "TALLYWORKS_DATABASE_PASSWORD",
}

_NON_CLI_PARAMS = {"spark", "api_key", "service"}


def jdbc_url(url: str) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(url, credentials)


_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Database: jdbc_url,
}


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` keyword arguments for a job parameter."""
    if get_origin(parameter.annotation) is Literal:
        return {"choices": get_args(parameter.annotation), "default": parameter.default}
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    converter = _ARG_PARSERS.get(arg_type, arg_type)
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    if parameter.default is parameter.empty:
        return {"type": converter, "required": True}
    help_text = None if parameter.default is None else "default: %(default)s"
    return {"type": converter, "default": parameter.default, "help": help_text}


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a job and show the top of its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output-dir", help="the folder in which to publish the result"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _NON_CLI_PARAMS | {"output_dir"}:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig()
    logging.getLogger("tallyworks").setLevel(logging.INFO)

    job_name = options.pop("job")
    parameters = inspect.signature(jobs[job_name]).parameters
    if "api_key" in parameters:
        options["api_key"] = os.environ.get(API_KEY_ENV_VAR)
    # Jobs that don't write their own output are reports, published here under the job name.
    report_dir = None if "output_dir" in parameters else options.pop("output_dir")

    spark = session_builder().getOrCreate()
    result = jobs[job_name](spark, **options)
    if report_dir:
        result = Table(spark, f"{report_dir}/{job_name}").replace(result).read()
    result.show(truncate=120)
