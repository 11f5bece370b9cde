"""Expose DataFrame-returning functions as CLI commands, mapping their parameters to arguments."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import build_session

Commands = Mapping[str, Callable[..., DataFrame]]

_PARSERS = {int: int, float: float, date: date.fromisoformat, dict | None: json.loads}


def create_base_parser(program: str, description: str) -> argparse.ArgumentParser:
    """Create a parser with the options shared by all commands."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument("--show", type=int, default=100, help="result rows to print")
    return parser


def add_commands(
    parser: argparse.ArgumentParser, commands: Commands
) -> argparse.Action:
    """Add one subcommand per function and return the subparsers action so callers can add more."""
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in commands.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function, application=subparser.prog)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_argument(subparser, parameter)
    return subparsers


def execute(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    source_loaders: Mapping[type, Callable[[SparkSession, str], object]],
) -> None:
    """Run the selected command and show its result.

    ``source_loaders`` maps parameter types to functions that load a value from a path.
    """
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(options.pop("application"))
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is SparkSession:
            options[name] = spark
        elif parameter.annotation in source_loaders:
            options[name] = source_loaders[parameter.annotation](spark, options[name])
    function(**options).show(rows_to_show, truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    kwargs = {"type": _PARSERS.get(arg_type, str)}
    if typing.get_origin(arg_type) is typing.Literal:
        kwargs.update(
            choices=typing.get_args(arg_type),
            metavar=parameter.name,
            help="%(choices)s",
        )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **kwargs)
