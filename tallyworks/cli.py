"""Runs any job or report from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tallyworks import plans, streaming
from tallyworks.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions that take ``(spark, source)`` first, excluding ``read_`` helpers."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and not name.startswith(("_", "read_"))
    }


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job, master, export_path, num_rows = (
        options.pop(name) for name in ("job", "master", "export", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if export_path:
        result.write.parquet(export_path)
    else:
        result.show(num_rows, truncate=40)


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder with the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if parameter.annotation.startswith("str") else _json_value,
                default=parameter.default,
                help="default: %(default)s",
            )
        subparser.add_argument(
            "--master", help="such as local[8]; by default that of spark-submit"
        )
        subparser.add_argument(
            "--export",
            help="write the result to this new Parquet folder instead of printing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    return parser


def _json_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(f"{text!r} is not JSON") from None
