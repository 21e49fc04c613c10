"""Command-line interface. Each entry point becomes a subcommand, with its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tallymill.catalog import entry_points
from tallymill.operators.controls import ControlError
from tallymill.operators.schedules import AssetKind
from tallymill.periods import shift_month
from tallymill.policy import AccountOverride, AccountingPolicy
from tallymill.runtime.session import build_session
from tallymill.settings import BASE_CASE, Threshold
from tallymill.sinks.outputs import OutputFolder
from tallymill.sources.formats import FILE_FORMATS
from tallymill.streaming.runner import StreamConfig


def _parse_date(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _parse_month(text: str) -> str:
    return f"{shift_month(_parse_date('today'), -1):%Y-%m}" if text == "last" else text


def _parse_yes_no(text: str) -> bool:
    return bool(["no", "yes"].index(text))


# Option name -> (parser, help text).
_OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "as_of": (_parse_date, "the reporting date, YYYY-MM-DD or 'today'"),
    "assumptions": (
        lambda text: BASE_CASE._replace(**json.loads(text)),
        "JSON object of rates that differ from the base case",
    ),
    "batches": (int, "in how many steps to take in new pulls"),
    "bucket_bounds": (
        lambda text: list(map(int, text.split(","))),
        "last days of the age buckets, such as 30,60,90",
    ),
    "buckets": (int, "number of buckets; by default one per 2 GiB"),
    "budget": (str, "output folder of load_budget"),
    "compact": (_parse_yes_no, "yes or no"),
    "control_sql": (str, "SQL that returns the expected row_count or control_total"),
    "cutoffs": (
        lambda text: text.split(","),
        "months of earlier closes, separated by commas",
    ),
    "end": (_parse_month, "final month, YYYY-MM or 'last'"),
    "file_format": (str, ", ".join(FILE_FORMATS)),
    "filter_groups": (json.loads, "JSON list of lists of SQL conditions"),
    "first_load_before": (datetime.fromisoformat, "ISO 8601 date or time"),
    "horizon": (int, "months ahead"),
    "ids": (str, "name of the extract that holds the ids"),
    "kinds": (
        lambda text: [AssetKind(**item) for item in json.loads(text)],
        "JSON list of kinds of asset",
    ),
    "material": (
        lambda text: Threshold(*map(Decimal, text.split(","))),
        "AMOUNT,SHARE such as 5000,0.10",
    ),
    "max_deltas": (
        int,
        "how many runs in a row may append their changes before these are folded in",
    ),
    "moment": (datetime.fromisoformat, "ISO 8601 date or time"),
    "month": (_parse_month, "the month to close or report through, YYYY-MM or 'last'"),
    "months": (int, "number of trailing months"),
    "overrides": (
        lambda text: [AccountOverride(**item) for item in json.loads(text)],
        "JSON list of account assignments",
    ),
    "pace": (
        lambda text: StreamConfig(**json.loads(text)),
        'JSON object such as {"interval": "5 minutes"}',
    ),
    "parameters": (json.loads, "JSON object of values for :name markers"),
    "partners": (json.loads, "JSON object of subsidiary ids by account number"),
    "period": (str, "TTM, YYYY-Qn, YYYY-MM or YYYY-MM:YYYY-MM"),
    "periods": (lambda text: text.split(","), "periods, separated by commas"),
    "phase": (str, "close, post-close, reforecast or all"),
    "places": (int, "how many to list"),
    "policy": (AccountingPolicy.from_json, "JSON object of policy fields"),
    "properties": (lambda text: text.split(","), "property names, separated by commas"),
    "quarter": (str, "YYYY-Qn"),
    "quota": (Decimal, "amount"),
    "record_type": (str, "customer, transaction, account, period or unit"),
    "refresh": (_parse_yes_no, "yes or no"),
    "sales_process": (str, "pipeline id"),
    "scenarios": (
        lambda text: [BASE_CASE._replace(**item) for item in json.loads(text)],
        "JSON list of assumptions",
    ),
    "significant": (
        lambda text: Threshold(*map(Decimal, text.split(","))),
        "AMOUNT,SHARE such as 2500,0.05",
    ),
    "sql": (str, "the request, in Spark SQL"),
    "start": (str, "first month, YYYY-MM"),
    "statement": (str, "path of a table of bank statement lines"),
    "test_from": (date.fromisoformat, "YYYY-MM-DD"),
    "threshold": (Decimal, "least similarity, above 0 and up to 1"),
    "total_column": (str, "the column whose sum is checked"),
    "verify": (_parse_yes_no, "yes or no"),
    "window_days": (int, "how many days an entry may precede its statement line"),
}


def _make_option_parser(name: str) -> Callable[[str], object]:
    """Return a parser for an option's value. A value given as ``@path`` is read from that file."""

    def parse(text: str) -> object:
        try:
            return _OPTIONS[name][0](
                Path(text[1:]).read_text() if text.startswith("@") else text
            )
        except (OSError, TypeError, ValueError, ArithmeticError) as error:
            raise argparse.ArgumentTypeError(
                f"expected {_OPTIONS[name][1]} ({error})"
            ) from error

    return parse


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> None:
    description = inspect.getdoc(function)
    parameters = inspect.signature(function).parameters
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    subparser.add_argument("--data-dir", required=True, help="folder with the extracts")
    if "output" in parameters:
        subparser.add_argument("--output", required=True, help="folder to publish to")
    else:
        subparser.add_argument(
            "--output", help="folder to publish to; without it the first rows are shown"
        )
        subparser.add_argument("--file-format", choices=FILE_FORMATS)
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            has_scalar_default = isinstance(
                parameter.default, str | int | date | Decimal
            )
            default_help = (
                f" (default: {parameter.default})" if has_scalar_default else ""
            )
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=_make_option_parser(parameter.name),
                help=_OPTIONS[parameter.name][1] + default_help,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill",
        description="Finance and revenue-operations analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    datasets_parser = subparsers.add_parser(
        "datasets",
        help="List the current datasets of an output folder and where they lie.",
    )
    datasets_parser.add_argument("--output", required=True)
    datasets_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer in use instead",
    )
    for name, function in sorted(entry_points().items()):
        _add_command(subparsers, name, function)
    return parser


def _print_datasets(spark: SparkSession, output: str) -> None:
    snapshot = OutputFolder(spark, output).current()
    for name in sorted(snapshot.datasets):
        for path in snapshot.paths(name):
            print(f"{name}\t{path}")


def _run_job(spark: SparkSession, name: str, options: dict) -> None:
    function = entry_points()[name]
    if "output" in inspect.signature(function).parameters:
        function(spark, **options).show()
        return
    output = options.pop("output", None)
    file_format = options.pop("file_format", "parquet")
    result = function(spark, **options)
    if output is None:
        result.show()
        return
    with OutputFolder(spark, output, file_format).publish() as snapshot:
        snapshot.write(**{name: result})
    _print_datasets(spark, output)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    command = options.pop("command")
    if command != "datasets":
        try:
            _run_job(build_session(), command, options)
        except (ControlError, FileNotFoundError, ValueError) as error:
            raise SystemExit(f"tallymill {command}: {error}") from error
    elif options["superseded"]:
        for path in OutputFolder(build_session(), options["output"]).superseded_paths():
            print(path)
    else:
        _print_datasets(build_session(), options["output"])
