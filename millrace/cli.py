"""Command-line interface. Run ``python -m millrace COMMAND --help`` for details on each job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from millrace import scratch
from millrace.commands import COMMANDS, REPORTS
from millrace.monitoring.alerts import DEFAULT_LINKS
from millrace.session import build_session
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import FEEDS
from millrace.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 200
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _threshold(text: str) -> tuple[str, float]:
    kpi, _, value = text.partition("=")
    return kpi, float(value)


# argparse settings for each command parameter, keyed by parameter name.
_POSITIONAL = {
    "feed": {"choices": _FEEDS_BY_NAME, "help": "the feed to work on"},
    "name": {"choices": REPORTS, "metavar": "REPORT", "help": "one of: %(choices)s"},
}
_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "start": {"type": date.fromisoformat, "help": "first day of a date range"},
    "end": {"type": date.fromisoformat, "help": "last day of a date range"},
    "since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day to compare with",
    },
    "plant": {"help": "id of the one plant to show"},
    "program": {"default": "EV", "help": "product program (default: %(default)s)"},
    "app_link": {
        "default": DEFAULT_LINKS.app,
        "help": "address of the app, for alerts",
    },
    "chat_link": {
        "default": DEFAULT_LINKS.chat,
        "help": "address of the chat, for alerts",
    },
    "threshold": {
        "type": _threshold,
        "action": "append",
        "default": [],
        "metavar": "KPI=VALUE",
    },
    "model_version": {
        "default": "1",
        "help": "recorded with the run and every prediction",
    },
    "model_from": {
        "metavar": "DATABASE",
        "help": "also score with that database's latest model",
    },
    "model_location": {
        "metavar": "FOLDER",
        "help": "where that database is, without a metastore",
    },
    "month": {
        "type": date.fromisoformat,
        "action": "append",
        "required": True,
        "metavar": "DAY",
    },
    "limit": {"type": int, "help": "the length of a ranking"},
    "below": {"type": float, "help": "the threshold of a list of breaches, in percent"},
    "max_lead_days": {"type": float, "help": "the longest acceptable mean lead time"},
    "min_availability": {
        "type": float,
        "help": "the lowest acceptable availability, from 0 to 1",
    },
    "scenarios": {"required": True, "metavar": "PATH"},
    "every": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes'; default: catch up and stop",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new session and clean up its scratch files afterwards."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        scratch.cleanup_run(spark)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function in ``COMMANDS``, based on its signature."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Manufacturing analytics jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = command.__doc__
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        for name, parameter in signature.parameters.items():
            _add_options(subparser, name, required=parameter.default is parameter.empty)
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--output", metavar="FOLDER", help="write Parquet instead of printing"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command, and print or write its result."""
    parameters = inspect.signature(args.command).parameters
    result = args.command(
        **{name: _resolve_argument(spark, args, name) for name in parameters}
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _add_options(parser: argparse.ArgumentParser, name: str, required: bool) -> None:
    if name == "warehouse":
        parser.add_argument(
            "--database", required=required, help="created if it is missing"
        )
        parser.add_argument(
            "--location", metavar="FOLDER", help="where a new database is kept"
        )
    elif name == "feeds":
        parser.add_argument(
            "--feeds", required=required, metavar="FOLDER", help="delivered files"
        )
    elif name in _POSITIONAL:
        parser.add_argument(name, **_POSITIONAL[name])
    elif name != "spark":
        parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])


def _resolve_argument(spark: SparkSession, args: argparse.Namespace, name: str) -> Any:
    match name:
        case "spark":
            return spark
        case "warehouse":
            return args.database and Warehouse(spark, args.database, args.location)
        case "feeds":
            return args.feeds and FeedFolder(spark, args.feeds)
        case "feed":
            return _FEEDS_BY_NAME[args.feed]
    return getattr(args, name)
