"""Command-line interface: one subcommand per job, plus subcommands for a published warehouse.

Each subcommand's options are generated from its function's signature, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowtrace import jobs
from flowtrace.plans.dashboard import lookups, served
from flowtrace.plans.warehouse.changes import refresh_and_compare
from flowtrace.plans.warehouse.opening import open_warehouse
from flowtrace.plans.warehouse.published import Warehouse, report_checks
from flowtrace.session import build_session, scratch_scope
from flowtrace.sources.tables import Table

logger = logging.getLogger("flowtrace")

_FOLDER_OPTIONS = {
    "data_dir": ("--input", "holds the raw inputs"),
    "out_dir": ("--output", "holds the job's tables"),
    "warehouse": ("--warehouse", "a refresh's output folder"),
}
_POSITIONAL_ARGS = {"statement": "a Spark SQL query", "table": "the table's folder"}
_HELP = {
    "files_per_batch": "default: all files that have arrived",
    "interval": "keep running, with a batch this often, such as '1 minute'",
}


class _LoggedErrorTracker(logging.Handler):
    """Tracks whether any error was logged, including non-fatal ones such as a file that failed to land."""

    seen = False

    def emit(self, record: logging.LogRecord) -> None:
        self.seen = True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    error_tracker = _LoggedErrorTracker(logging.ERROR)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    logger.addHandler(error_tracker)
    try:
        spark = build_session(args.master)
        with scratch_scope(spark):
            _save_or_show(_call_with_arguments(args.function, spark, args), args)
    except Exception:
        logger.exception("%s failed", args.command)
    finally:
        logger.removeHandler(error_tracker)
    return int(error_tracker.seen)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowtrace", description="Trace laundered money through payment ledgers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    ask_parser = subparsers.add_parser(
        "ask",
        help="Answer a question from a published warehouse, without staging anything.",
    )
    ask_subparsers = ask_parser.add_subparsers(required=True, metavar="QUESTION")
    for query in (
        lookups.account,
        lookups.transaction,
        lookups.transaction_attacks,
        *served.DASHBOARD_QUERIES,
    ):
        _add_command(ask_subparsers, query)
    for function in (
        sql,
        check,
        unused,
        compact,
        refresh_and_compare,
        *(getattr(jobs, name) for name in jobs.__all__),
    ):
        _add_command(subparsers, function)
    return parser


def _add_command(subparsers: Any, function: Callable) -> None:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    parser.set_defaults(function=function)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    _add_options(parser, function)
    if inspect.signature(function).return_annotation == "DataFrame":
        parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result as Parquet to this new folder",
        )
        parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print when it is not saved",
        )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        arg_type = {"int": int, "float": float}.get(
            parameter.annotation.removesuffix(" | None"), str
        )
        if name in _FOLDER_OPTIONS:
            flag, help_text = _FOLDER_OPTIONS[name]
            parser.add_argument(
                flag, dest=name, required=True, metavar="FOLDER", help=help_text
            )
            if name == "warehouse":
                parser.add_argument("--size", help="default: that of the last refresh")
        elif name in _POSITIONAL_ARGS:
            parser.add_argument(name, help=_POSITIONAL_ARGS[name])
        elif dataclasses.is_dataclass(default):
            _add_options(parser, type(default))
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is not parameter.empty:
            parser.add_argument(
                flag,
                type=arg_type,
                default=default,
                help=_HELP.get(name, "default: %(default)s"),
            )
        elif name != "spark":
            parser.add_argument(flag, type=arg_type, required=True)


def _call_with_arguments(
    function: Callable, spark: SparkSession, args: argparse.Namespace
) -> Any:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.name == "spark":
            return spark
        if parameter.name == "warehouse":
            return Warehouse.existing(spark, args.warehouse, args.size)
        if dataclasses.is_dataclass(parameter.default):
            return _call_with_arguments(type(parameter.default), spark, args)
        return getattr(args, parameter.name)

    return function(
        *map(resolve_argument, inspect.signature(function).parameters.values())
    )


def _save_or_show(result: DataFrame | None, args: argparse.Namespace) -> None:
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Query a warehouse's raw tables, published tables and views by name."""
    open_warehouse(warehouse.spark, warehouse.folder, warehouse.size)
    return warehouse.spark.sql(statement)


def check(warehouse: Warehouse) -> None:
    """Run the declared data quality checks on the published tables and fail on any violation."""
    report_checks(warehouse.check(), must_pass=True)


def unused(warehouse: Warehouse) -> None:
    """List the folders that the published tables no longer need. Nothing is deleted."""
    for table in warehouse.published().values():
        for folder in table.unused_folders():
            print(folder)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's small batch files into a few large files. Stop the table's writer first."""
    Table(spark, table).compact()
