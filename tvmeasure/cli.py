"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from tvmeasure.operators.alerts import MESSAGE_FORMAT_COLUMNS
from tvmeasure.plans import catalog
from tvmeasure.scope import ORDER_VERSIONS, Scope
from tvmeasure.session import build_session
from tvmeasure.sources.scratch import temporary_stages
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Tables
from tvmeasure.sources.webhook import Webhook


def _webhook_from_env(variable: str) -> Webhook:
    if not os.environ.get(variable):
        raise argparse.ArgumentTypeError(
            f"the environment variable {variable} is not set"
        )
    return Webhook(os.environ[variable])


_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}

_SCOPE_OPTIONS: dict[str, dict[str, Any]] = {
    "start": {**_TIME, "help": "first instant of the report window, in UTC"},
    "end": {**_TIME, "help": "last instant of the report window, in UTC"},
    "country": {"help": "country of the report"},
    "app": {"help": "product whose use is the conversion"},
    "deals": {"type": int, "nargs": "+", "help": "deal numbers; all deals if left out"},
    "listed_sellers": {
        "nargs": "+",
        "help": "sellers whose delivery makes a lookback unnecessary",
    },
    "lookback_days": {
        "type": int,
        "help": "how far the universe of other deals looks back",
    },
    "owned_exchange": {"type": int, "help": "exchange whose slots are owned inventory"},
    "owned_seller": {"help": "seller whose slots are owned inventory"},
    "order_version": {
        "choices": ORDER_VERSIONS,
        "help": "which version of an order to report",
    },
}

# Each option is added only to jobs that have a parameter of the same name.
_JOB_OPTIONS: dict[str, dict[str, Any]] = {
    "cuts": {
        **_TIME,
        "nargs": "+",
        "help": "times at which one batch ends and the next begins",
    },
    "as_of": {**_TIME, "help": "use only the rows loaded before this time"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "drop_null": {
        "action": "store_true",
        "help": "leave out the row that stands for unknown TVs",
    },
    "min_seconds": {"type": int, "help": "sessions must be longer than this"},
    "share": {"type": float, "help": "share between 0 and 1"},
    "salt": {"help": "text that fixes the random draw"},
    "cap": {"type": int, "help": "impressions allowed per TV"},
    "picks": {"type": int, "help": "how many to choose"},
    "monitor": {"help": "name under which alerts are posted"},
    "message_form": {
        "choices": MESSAGE_FORMAT_COLUMNS,
        "help": "whether alerts hold the log trail",
    },
    "webhook": {
        "type": _webhook_from_env,
        "metavar": "VARIABLE",
        "help": "environment variable holding the webhook address; without it nothing is sent",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tvmeasure", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the job's input"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        subparser.add_argument(
            "--landed", help="read the feeds from feed_partition_load's output"
        )
        parameters = inspect.signature(job).parameters
        options = {
            option: kwargs
            for option, kwargs in _JOB_OPTIONS.items()
            if option in parameters
        }
        if "scope" in parameters:
            options |= _SCOPE_OPTIONS
        for option, kwargs in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result under ``<output>/results`` and print the result path."""
    args = vars(build_parser().parse_args(argv))
    options = {name: tuple(v) if isinstance(v, list) else v for name, v in args.items()}
    name = options.pop("job")
    source = options.pop("source")
    output_dir = options.pop("output")
    job = catalog.jobs()[name]
    parameters = inspect.signature(job).parameters
    if "scope" in parameters:
        options["scope"] = Scope(
            **{key: options.pop(key) for key in _SCOPE_OPTIONS if key in options}
        )
    if "output" in parameters:
        options["output"] = output_dir

    spark = build_session(f"tvmeasure {name}")
    if landed_dir := options.pop("landed", None):
        source = Tables.open(spark, source).with_landed_feeds(landed_dir)
    result_table = Output(spark, output_dir).table(f"results/{name}")
    with temporary_stages(spark):
        result_table.write(job(spark, source, **options))
    print(*result_table.folders())
