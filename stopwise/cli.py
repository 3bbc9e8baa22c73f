"""Command-line interface: one subcommand per job, with an option for each supported parameter."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from stopwise.plans import (
    baseline,
    deliveries,
    experiments,
    features,
    forecasts,
    intake,
    monthly,
    profiling,
    releases,
    scoring,
    streams,
    traffic,
    training,
    transforms,
)
from stopwise.session import build_session
from stopwise.sources.files import all_paths_under
from stopwise.sources.tables import publish
from stopwise.streaming.runner import Pace

COMMAND_MODULES = (
    intake,
    profiling,
    features,
    transforms,
    baseline,
    traffic,
    forecasts,
    scoring,
    training,
    experiments,
    releases,
    monthly,
    deliveries,
    streams,
)

_PARSERS = {"date": date.fromisoformat, "int": int, "str | None": str}


def jobs(
    topics: Sequence[ModuleType] = COMMAND_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions in `topics` whose first parameters are `spark, data_dir`."""
    return {
        name: member
        for module in topics
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    topics: Sequence[ModuleType] = COMMAND_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stopwise", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(topics).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="where to save; without it, nothing is kept"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, topics: Sequence[ModuleType] = COMMAND_MODULES
) -> None:
    options = vars(build_parser(topics).parse_args(argv))
    name = options.pop("job")
    output_dir = options["output_dir"]
    job = jobs(topics)[name]
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)
    spark = build_session(f"stopwise {name}")
    result = job(spark, **options)
    if output_dir and not all_paths_under(spark, result.inputFiles(), output_dir):
        result = publish(result, f"{output_dir}/results/{name}")
    result.show(truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation == "bool":
        parser.add_argument(flag, action="store_true")
    elif annotation == "Sequence[str]":
        parser.add_argument(flag, nargs="+", **default_kwargs)
    elif annotation == "Pace":
        parser.add_argument(
            "--every",
            dest=parameter.name,
            type=lambda interval: Pace(interval=interval),
            default=parameter.default,
            help="keep running, and look for new files this often, such as '1 minute'",
        )
    elif is_dataclass(parameter.default):
        parser.add_argument(
            flag,
            type=lambda overrides: replace(
                parameter.default, **ast.literal_eval(overrides)
            ),
            default=parameter.default,
            help="changes to the defaults, such as \"{'seed': 7}\": %(default)s",
        )
    elif annotation in _PARSERS and parameter.name != "output_dir":
        parser.add_argument(flag, type=_PARSERS[annotation], **default_kwargs)
