"""Command-line interface for individual stages, full retraining cycles, streaming jobs and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreloom import commands
from scoreloom.jobs.journal import StageFailed
from scoreloom.jobs.workspace import AlreadyRunning
from scoreloom.models.registry import MissingModel
from scoreloom.plans.catalog import discover_plans
from scoreloom.session import build_session
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import SchemaMismatch

_PARSERS: dict[str, Callable[[str], Any]] = {
    "int": int,
    "float": float,
    "datetime": datetime.fromisoformat,
}

# Errors with self-explanatory messages, logged without a stack trace.
_HANDLED_ERRORS = (
    AlreadyRunning,
    AnalysisException,
    MissingModel,
    OSError,
    SchemaMismatch,
    StageFailed,
)

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a stage failed or its input was rejected, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, plan in discover_plans().items():
            print(f"{name}: {_summary(plan)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    spark = spark or build_session()
    for parameter in _get_parameters(command):
        if (
            _get_type_name(parameter) == "Folder"
            and options[parameter.name] is not None
        ):
            options[parameter.name] = Folder(spark, options[parameter.name])
    try:
        _display_result(command(**options))
    except _HANDLED_ERRORS as error:
        _log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``commands`` and one option per parameter."""
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    subcommands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in commands.ALL_COMMANDS:
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=_summary(command), description=inspect.getdoc(command)
        )
        subcommand.set_defaults(command=command)
        for parameter in _get_parameters(command):
            _add_option(subcommand, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "name":
        parser.add_argument(
            "name",
            choices=list(discover_plans()),
            metavar="name",
            help="see the queries command",
        )
        return
    if _get_type_name(parameter) == "bool":
        kwargs = {"action": "store_true"}
    else:
        required = parameter.default is inspect.Parameter.empty
        kwargs = {
            "type": _PARSERS.get(_get_type_name(parameter), str),
            "required": required,
            "default": parameter.default,
        }
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        help=commands.OPTION_HELP[parameter.name],
        **kwargs,
    )


def _get_parameters(command: Callable[..., Any]) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())


def _get_type_name(parameter: inspect.Parameter) -> str:
    return parameter.annotation.removesuffix(" | None")


def _summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _display_result(result: Any) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        print(json.dumps(result, indent=1))
