"""Command-line interface. Each command in ``drillframe.commands`` becomes a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from drillframe.commands import COMMANDS
from drillframe.session import build_session


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    args = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("drillframe").setLevel(logging.INFO)
    command = args.pop("command")
    command(build_session(args.pop("master")), **args)


def build_parser(commands: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subparser per command; parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="drillframe", description="Run a job or a query."
    )
    parser.add_argument("--master", help="where Spark runs, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if default is parameter.empty:
            parser.add_argument(parameter.name, type=value_type)
        elif default is False:
            parser.add_argument(option, action="store_true")
        else:
            nargs = "+" if isinstance(default, tuple) else None
            help_text = None if default is None else "default: %(default)s"
            parser.add_argument(
                option, type=value_type, default=default, nargs=nargs, help=help_text
            )
