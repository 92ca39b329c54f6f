"""Command-line interface: `python -m rainledger <command> --help`."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rainledger.commands import (
    OPTION_CHOICES,
    COMMANDS,
    OPTION_GROUPS,
    OPTION_HELP,
    TABLE_OPTIONS,
)
from rainledger.plans.result import JobResult
from rainledger.session import build_session
from rainledger.sources.tables import SPLIT_CSV_CONFIG_KEY, Table

_CONVERTERS = {int: int, float: float, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rainledger", description="Daily station tables and rainfall models."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        help="a Spark setting, as name=value",
    )
    parser.add_argument(
        "--split-csv",
        action="append_const",
        dest="conf",
        const=(SPLIT_CSV_CONFIG_KEY, "true"),
        help="read large CSV files with many tasks; no value may then hold a line break",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if name in OPTION_GROUPS:
            _add_options(parser, OPTION_GROUPS[name])
        elif value_type is bool:
            parser.add_argument(flag, action="store_true", help=OPTION_HELP.get(name))
        elif value_type is not SparkSession:
            has_default = parameter.default not in (None, parameter.empty)
            parser.add_argument(
                flag,
                type=_CONVERTERS.get(value_type, str),
                choices=OPTION_CHOICES.get(name),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                metavar={Table: "PATH", date: "YYYY-MM-DD"}.get(
                    value_type, "NAME" if name == "name" else None
                ),
                help=OPTION_HELP.get(name, "")
                + (" (default: %(default)s)" if has_default else ""),
            )


def _call_with_options(
    function: Callable, spark: SparkSession, options: argparse.Namespace
):
    def resolve_argument(name: str):
        if name == "spark":
            return spark
        if name in OPTION_GROUPS:
            return _call_with_options(OPTION_GROUPS[name], spark, options)
        value = getattr(options, name)
        if name not in TABLE_OPTIONS or value is None:
            return value
        schema, _ = TABLE_OPTIONS[name]
        table = Table(spark, value, schema)
        table.check_columns()
        return table

    return function(*map(resolve_argument, inspect.signature(function).parameters))


def _print_reports(
    result: JobResult | StreamingQuery | DataFrame | list[DataFrame],
) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if isinstance(result, JobResult):
        result = result.report()
    for report_df in result if isinstance(result, list) else [result]:
        _print_report(report_df)


def _print_report(report_df: DataFrame) -> None:
    """Print all rows as TSV followed by a blank line, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report_df.columns)
    writer.writerows(report_df.toLocalIterator())
    writer.writerow([])


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"rainledger {options.command}", settings=dict(options.conf))
    _print_reports(_call_with_options(COMMANDS[options.command], spark, options))
