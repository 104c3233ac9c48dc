"""Build subcommands from the functions in ``commands`` and map their errors to exit codes."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from itertools import product
from os.path import abspath
from pathlib import PurePath
from typing import get_args

from credit_signals.cli.commands import COMMANDS
from credit_signals.errors import CreditSignalsError
from credit_signals.periods import parse_date
from credit_signals.session import build_session, build_local_session

# An output directory may be overwritten entirely, so it must not contain any other directory the command uses.
_OUTPUT_FOLDERS = ("target", "quarantine")
_INPUT_FOLDERS = (
    "source",
    "notices",
    "coefficients",
    "labelled",
    "topic",
    "baselines",
    "data_dir",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exit with 2 on invalid arguments, before Spark starts, and with 1 on ``CreditSignalsError``."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    cores = options.pop("local")
    for output_option, other_option in product(
        _OUTPUT_FOLDERS, _OUTPUT_FOLDERS + _INPUT_FOLDERS
    ):
        if output_option != other_option and _contains_path(
            options.get(output_option), options.get(other_option)
        ):
            parser.error(
                f"--{output_option} must not be, or contain, --{_to_kebab_case(other_option)}"
            )
    spark = (
        build_local_session(cores)
        if cores
        else build_session(f"credit-signals {_to_kebab_case(command.__name__)}")
    )
    try:
        command(spark, **options)
    except CreditSignalsError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and one option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(
        prog="credit-signals", description="Behavioural credit risk on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for small tables",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{_to_kebab_case(parameter.name)}"
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(option, type=_get_type_converter(arg_type), required=True)
    else:
        parser.add_argument(
            option,
            type=_get_type_converter(arg_type),
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_type_converter(arg_type: type) -> Callable[[str], object]:
    parse = {date: parse_date, datetime: _parse_instant}.get(arg_type, arg_type)

    def convert(text: str) -> object:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert


def _parse_instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _contains_path(directory: str | None, path: str | None) -> bool:
    return bool(directory and path) and PurePath(abspath(path)).is_relative_to(
        abspath(directory)
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
