"""Command-line interface with one subcommand per entry point in `commands` and one option per parameter."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from threading import Event

from pyspark.sql import SparkSession

import tickloom
from tickloom.commands import BATCH_COMMANDS, STREAM_COMMANDS
from tickloom.errors import InputError
from tickloom.session import create_session
from tickloom.streaming.runtime import BATCH_INTERVAL


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


_OPTIONS = {
    "name": {"help": "name of the query"},
    "data": {"help": "folder with one <table>.parquet per input table"},
    "output": {"help": "folder to write into"},
    "messages": {"help": "table of exchange messages"},
    "topic": {"help": "a folder, or kafka://host:port/topic"},
    "ticks": {"help": "table of ticks"},
    "features": {"help": "table of feature rows"},
    "archive": {
        "help": "folder of the live job, which holds its tick archive and its state"
    },
    "store": {"help": "the offline feature table"},
    "symbol": {"help": "a symbol, in any case"},
    "online": {"help": "table of online entries"},
    "requests": {"help": "table of API calls"},
    "symbols": {"help": "table of listed symbols"},
    "predictions": {"help": "the prediction log"},
    "access_log": {"help": "the HTTP access log"},
    "registry": {"help": "folder of the model registry"},
    "versions": {
        "help": "table of model versions, such as <registry>/model_versions.parquet"
    },
    "stage_requests": {"help": "table of manual stage changes"},
    "model": {"help": "name of the registered model (default: %(default)s)"},
    "as_of": {
        "type": iso_time,
        "help": "ISO time to take as now (default: that of the newest row)",
    },
    "min_improvement": {
        "type": float,
        "help": "gain in ROC AUC needed for promotion (default: %(default)s)",
    },
    "threshold": {
        "type": float,
        "help": "share of drifted features that raises an alert (default: %(default)s)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="tickloom", description=tickloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*BATCH_COMMANDS, *STREAM_COMMANDS):
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in _parameters(command):
            default_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **default_kwargs,
                **_OPTIONS[parameter.name],
            )
        if command in STREAM_COMMANDS:
            subparser.add_argument(
                "--once", action="store_true", help="process what is waiting, then exit"
            )
            subparser.add_argument(
                "--interval",
                type=seconds,
                default=BATCH_INTERVAL,
                help="seconds between batches",
            )
            subparser.add_argument(
                "--batch-size", type=int, help="most files, or Kafka records, per batch"
            )
            subparser.add_argument(
                "--compact",
                action="store_true",
                help="compact past days before exiting",
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. Streaming jobs run until SIGINT or SIGTERM, unless `--once` is given."""
    command = args.command
    job = command(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _parameters(command)
        },
    )
    if command in BATCH_COMMANDS:
        return
    if args.once:
        job.drain(args.batch_size)
    else:
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        job.follow(stop_event, args.interval, args.batch_size)
    if args.compact:
        job.compact()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in a new Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tickloom.__name__).setLevel(logging.INFO)
    with create_session(f"tickloom {args.command.__name__}") as spark:
        try:
            run(spark, args)
        except InputError as error:
            raise SystemExit(f"tickloom: {error}") from error


def _parameters(command: Callable) -> list[inspect.Parameter]:
    """Return an entry point's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]
