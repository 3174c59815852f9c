"""CLI for all jobs: ``python -m riskframe JOB --data DIR [--out DIR] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from riskframe import plans, streaming
from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose required parameters are exactly ``(spark, data_dir)``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [param.name for param in parameters if param.default is param.empty]
        if (
            function.__module__ == module.__name__
            and not name.startswith("_")
            and required == ["spark", "data_dir"]
        ):
            jobs[name] = function
    return jobs


def parse_job_settings(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Keyword arguments from texts such as ``top=10`` or ``search.costs.fraud_loss=800``."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    settings: dict[str, Any] = {}
    for override in overrides:
        path, _, raw_value = override.partition("=")
        name, *field_path = path.split(".")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {', '.join(defaults) or 'none'}"
            )
        settings[name] = _replace_nested_field(
            settings.get(name, defaults[name]), field_path, _parse_value(raw_value)
        )
    return settings


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        settings = parse_job_settings(job, args.set)
    except ValueError as exc:
        parser.error(str(exc))

    job_writes_output = "out_dir" in inspect.signature(job).parameters
    if job_writes_output:
        settings["out_dir"] = args.out
    try:
        result_df = job(build_session(args.job, args.master), args.data, **settings)
    except (MissingInputError, UnusableDataError) as exc:
        print(f"{args.job}: {exc}", file=sys.stderr)
        return 1
    if args.out and not job_writes_output:
        result_df.write.parquet(f"{args.out}/{args.job}")
    else:
        result_df.show(args.show)
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "riskframe",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--out", help="the folder to write to")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    return parser


def _parse_value(raw_value: str) -> Any:
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value


def _replace_nested_field(config: Any, field_path: Sequence[str], value: Any) -> Any:
    if not field_path:
        return value
    field, *subpath = field_path
    if isinstance(config, dict):
        return {
            **config,
            field: _replace_nested_field(config.get(field), subpath, value),
        }
    if not (dataclasses.is_dataclass(config) and hasattr(config, field)):
        raise ValueError(f"{type(config).__name__} has no setting {field!r}")
    return dataclasses.replace(
        config, **{field: _replace_nested_field(getattr(config, field), subpath, value)}
    )
