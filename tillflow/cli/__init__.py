"""Command-line interface. Each public function in `batch` and `streams` is a subcommand.

A subcommand's keyword-only parameters are its options, and its docstring is its help text.
"""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from types import UnionType
from typing import get_args, get_origin

from tillflow.cli import batch, streams
from tillflow.session import build_session


@contextmanager
def _exit_on_interrupt() -> Iterator[None]:
    """Temporarily use the default SIGINT handler so Ctrl-C terminates the process.

    PySpark's own handler fails while a JVM call is in progress.
    """
    previous_handler = signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        yield
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Run a batch or streaming job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for module in (batch, streams):
        for name, function in vars(module).items():
            is_module_function = (
                inspect.isfunction(function) and inspect.getmodule(function) is module
            )
            if is_module_function and not name.startswith("_"):
                _add_command(subparsers, function)
    return parser


def _add_command(subparsers, function: Callable) -> None:
    help_text = inspect.getdoc(function)
    name = function.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=help_text.splitlines()[0], description=help_text
    )
    parser.set_defaults(run=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_argument_options(parameter)
            )
    parser.add_argument(
        "--settings", metavar="FILE", help="TOML file of addresses and credentials"
    )
    parser.add_argument(
        "--log", metavar="FOLDER", help="Parquet log to use in place of [log]'s"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't give one"
    )


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    default = parameter.default
    if get_origin(arg_type) is UnionType:
        arg_type = get_args(arg_type)[0]
    options = {"required": True} if default is parameter.empty else {"default": default}
    if options.get("default") is not None:
        options["help"] = "default: %(default)s"
    if arg_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        return {**options, "nargs": "+"}
    return {**options, "type": _instant if arg_type is datetime else arg_type}


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
