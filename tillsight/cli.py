"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tillsight.plans.analysis import analysis_run, database_analysis_run
from tillsight.plans.refresh import warehouse_refresh_run
from tillsight.plans.reporting import sql_reports_run
from tillsight.session import build_session
from tillsight.warehouse.extract import extract_sales

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "warehouse",
    "quality",
    "customers",
    "cohorts",
    "baskets",
    "revenue",
    "models",
    "incremental",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs that take a SparkSession and an input directory, keyed by name."""
    jobs = {
        job.__name__: job
        for job in (sql_reports_run, analysis_run, warehouse_refresh_run)
    }
    for package in _JOB_PACKAGES:
        jobs |= get_module_jobs(importlib.import_module(f"tillsight.{package}.jobs"))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the analytics jobs."""
    database_jobs = {
        job.__name__: job for job in (extract_sales, database_analysis_run)
    }
    run_command(
        "tillsight", "Retail customer analytics.", discover_jobs() | database_jobs, argv
    )


def run_command(
    program: str,
    description: str,
    jobs: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job selected by `argv`, optionally save the result, and show its first rows."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    _add_commands(parser, jobs)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
        result = result.sparkSession.read.parquet(result_path)
    result.show(truncate=40)


def _add_commands(parser: argparse.ArgumentParser, jobs: Mapping[str, Job]) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source"):
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    converter = {date: _day, type(None): str}.get(type(default), type(default))
    default_label = (
        "a new folder in shared storage" if parameter.name == "output_dir" else default
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        default=default,
        help=None if default_label is None else f"default: {default_label}",
    )


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
