"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shelfrank import plans, streaming
from shelfrank.session import with_defaults
from shelfrank.sources.storage import write_table

_SUPPORT_MODULES = {"inputs", "runner", "keyed_table"}

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def get_all_jobs() -> JobRegistry:
    """Return all batch and streaming jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if module.name not in _SUPPORT_MODULES
    )


def discover_jobs(modules: Iterable[ModuleType]) -> JobRegistry:
    """Find the public functions defined in `modules` that are annotated to return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def build_parser(available: JobRegistry | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted((available or get_all_jobs()).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a Parquet table"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> None:
    """Run a job in the session configured by `spark-submit` and show its first rows."""
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"shelfrank {job.__name__}").getOrCreate()
    result = job(with_defaults(spark), **options)
    (write_table(result, output_path) if output_path else result).show(truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type in (int, float, str):
        kwargs = {"type": param_type}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        return
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = "--" + parameter.name.replace("_", "-")
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(option, default=parameter.default, help=help_text, **kwargs)
