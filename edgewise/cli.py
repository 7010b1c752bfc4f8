"""CLI entry point: ``python -m edgewise [JOB SOURCE] [--output FOLDER] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

import edgewise.jobs
from edgewise.session import build_session
from edgewise.sources.store import write_output_table

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in a module that take ``(spark, source, ...)``, by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value) and value.__module__ == module.__name__
        if not name.startswith("_")
        and _get_parameter_names(value)[:2] == ["spark", "source"]
    }


def discover_jobs() -> dict[str, Job]:
    """Collect the jobs from every module in ``edgewise.jobs``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(edgewise.jobs.__path__, "edgewise.jobs."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the requested job and show its first rows, or list all jobs if none is given."""
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        "edgewise", description="Run a job, or list them all."
    )
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument(
        "source", nargs="?", default="", help="a Parquet folder or a database"
    )
    parser.add_argument(
        "--output", help="folder for the job's tables and its table 'result'"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:28} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return

    job = jobs[args.job]
    parameters = dict(map(_setting, args.set))
    if unknown := parameters.keys() - _get_parameter_names(job)[2:]:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    if "output" in _get_parameter_names(job):
        parameters["output"] = args.output
    result = job(build_session(), args.source, **parameters)
    (
        write_output_table(result, args.output, "result") if args.output else result
    ).show()


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def _setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
