"""Run a batch job, or run a predefined query against a folder of landed tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from firmlake.errors import JobStopped
from firmlake.jobs import accounts, board, gold, ingest, medallion, reports, resumable
from firmlake.plans.directory import all_queries
from firmlake.session import build_session
from firmlake.sources import changes
from firmlake.sources.csv import export_csv

JOBS = (
    ingest.inspect_download,
    ingest.land_snapshot,
    ingest.land_records,
    ingest.land_bundled_companies,
    ingest.ingest_companies,
    ingest.ingest_company_sample,
    ingest.load_code_tables,
    ingest.load_natures,
    ingest.read_unpacked_companies,
    resumable.continue_company_load,
    gold.build_gold,
    medallion.refresh_medallion,
    board.serve_lake_board,
    board.publish_board_tables,
    board.serve_stored_board,
    board.serve_headline,
    accounts.audit_accounts,
    changes.compact,
    reports.report_from_download,
)

# argparse options by type annotation; parameters of any other type are parsed as strings.
ARGUMENT_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command, num_rows, csv_folder = (
        options.pop(name) for name in ("command", "show", "csv")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    try:
        result = command(build_session(), **options)
    except JobStopped as exc:
        print(f"stopped: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        if csv_folder:
            export_csv(result, f"{csv_folder}/{command.__name__}")
        else:
            result.show(num_rows, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    groups = parser.add_subparsers(required=True)
    for group, summary, commands in (
        ("job", "load downloaded files, or read what was loaded", JOBS),
        (
            "query",
            "answer a question from a folder of landed tables",
            all_queries().values(),
        ),
    ):
        subparsers = groups.add_parser(group, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for command in commands:
            description = inspect.getdoc(command)
            help_text = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                command.__name__, help=help_text, description=description
            )
            _add_arguments(subparser, command)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI argument for each parameter after `spark`; those with defaults become options."""
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        arg_options = ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **arg_options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **arg_options
            )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--csv", metavar="FOLDER", help="export the whole result to FOLDER/NAME"
    )
    parser.set_defaults(command=command)
