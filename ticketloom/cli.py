"""Command-line interface with one subcommand per job. Job keyword arguments become options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from ticketloom import plans
from ticketloom.session import create_session
from ticketloom.sources.workspace import Workspace

Job = Callable[..., DataFrame]


class _Option(NamedTuple):
    name: str
    kind: Any
    default: Any


def discover_jobs() -> dict[str, Job]:
    """Return the functions in `ticketloom.plans` that take (spark, data_dir, ...), keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketloom").setLevel(logging.INFO)
    spark = create_session(args.master, dict(args.conf))
    if args.job is None:
        _print_status(Workspace(spark, args.workspace))
        return 0
    try:
        options = _get_option_values(args.job, args)
        result_df = args.job(spark, args.data, args.workspace, **options)
    except (FileNotFoundError, ValueError) as error:
        print(f"ticketloom: {error}", file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="ticketloom", description="Analyse service tickets."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, description: str, job: Job | None
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="Spark setting as KEY=VALUE",
        )
        command.add_argument(
            "--workspace", required=job is None, help="folder for stored outputs"
        )
        return command

    add_command("status", "List the outputs of a workspace and where they lie.", None)
    for name, job in discover_jobs().items():
        command = add_command(name, inspect.getdoc(job), job)
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        command.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=30, help="rows to print without --output"
        )
        _add_options(command, job)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _iter_options(source: Callable) -> Iterator[_Option]:
    """Yield an option for each keyword-only parameter of a job, or each field of a dataclass."""
    type_hints = get_type_hints(source)
    for name, parameter in inspect.signature(source).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY or dataclasses.is_dataclass(source):
            yield _Option(name, type_hints[name], parameter.default)


def _add_options(command: argparse.ArgumentParser, source: Callable) -> None:
    for name, option_type, default in _iter_options(source):
        if dataclasses.is_dataclass(option_type):
            _add_options(command, option_type)
            continue
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=next(iter(get_args(option_type)), option_type),
            nargs="+" if get_origin(option_type) is Sequence else None,
            default=default,
            help=f"default: {default}" if default else None,
        )


def _get_option_values(source: Callable, args: argparse.Namespace) -> dict[str, Any]:
    values = {}
    for name, option_type, _ in _iter_options(source):
        is_group = dataclasses.is_dataclass(option_type)
        values[name] = (
            option_type(**_get_option_values(option_type, args))
            if is_group
            else getattr(args, name)
        )
    return values


def _print_status(workspace: Workspace) -> None:
    for name in workspace.names():
        output = workspace.latest(name)
        rows_suffix = (
            f"  {output.facts['rows']} rows"
            if output and "rows" in output.facts
            else ""
        )
        print(f"{name:30} {output.path if output else 'incomplete'}{rows_suffix}")
