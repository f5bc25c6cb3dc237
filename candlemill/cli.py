"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Each subcommand is a function in `commands`. Its parameters map to the options defined here, and
parameters without a default are required.
"""

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence

from candlemill import commands
from candlemill.queries import catalog
from candlemill.session import build_session

DAY = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "tables": {"help": "folder of the input tables"},
    "landing": {"help": "folder of the landing zone"},
    "trusted": {"help": "folder of the trusted zone"},
    "history": {
        "help": "folder of the stored bar history, created from price_bars if absent"
    },
    "model": {"help": "folder of the stored model"},
    "out": {"help": "folder under which the results are stored"},
    "outcomes": {"help": "folder of the table that holds the outcome of every call"},
    "ids": {
        "help": "the requests or uploads to handle, else all",
        "type": int,
        "nargs": "+",
    },
    "keys": {"help": "landing or trusted keys, as the jobs report them", "nargs": "+"},
    "run_date": {"help": "the day of the run", **DAY},
    "until": {"help": "also run every later weekday up to this one", **DAY},
    "symbols": {
        "help": "the symbols to extract, else those in extract_requests",
        "nargs": "+",
    },
    "redo": {"help": "repeat work that is recorded as done", "action": "store_true"},
    "window": {"help": "rows per sample", "type": int},
    "train_share": {
        "help": "share of each symbol's samples to train on",
        "type": float,
    },
    "epochs": {
        "help": "passes over the train samples, earlier ones included",
        "type": int,
    },
    "hidden_sizes": {"help": "LSTM sizes to compare", "type": int, "nargs": "+"},
    "dropouts": {"help": "dropout rates to compare", "type": float, "nargs": "+"},
    "shards": {"help": "copies of the LSTM that train side by side", "type": int},
    "turns": {"help": "times in an epoch that those copies are averaged", "type": int},
    "checkpoint": {"help": "folder for the stream's progress; name it again to resume"},
    "every": {
        "help": "keep running at this interval, such as '1 minute', else stop when done"
    },
    "bucket": {"help": "the bucket whose notifications count"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(catalog()),
        "metavar": "QUERY",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "candlemill", description="Market price series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.ALL:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _session, *params = inspect.signature(command).parameters.values()
        for param in params:
            flag = f"--{param.name.replace('_', '-')}"
            required = param.default is param.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[param.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv` (default: the process arguments) and show its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    command(build_session(f"candlemill {command.__name__}"), **options).show()
