"""Run a job or report from the command line: ``python -m tickfold NAME --data-dir ...``.

Every public function in :mod:`tickfold.queries` is a command, and its parameters are the options.
Each job prints its report as one line of JSON, with start and end time, on success or failure.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickfold.market import DAILY_TABLES
from tickfold.model import Period
from tickfold.plans import rollback
from tickfold.plans.database import flatten_in_database, load_between_schemas
from tickfold.plans.deliveries import load_delivery
from tickfold.plans.dimension import load_dimension
from tickfold.plans.journal import JOURNAL
from tickfold.plans.reload import run_migration
from tickfold.plans.report import log
from tickfold.queries import (
    audits,
    equities,
    estimates,
    layout,
    links,
    loads,
    periods,
    prices,
    repairs,
    stages,
    streams,
    views,
)
from tickfold.session import build_session
from tickfold.sources.csv import Delivery
from tickfold.sources.jdbc import Connection, DatabaseSchema, Naming
from tickfold.sources.warehouse import Warehouse
from tickfold.streaming.inbox import Inbox
from tickfold.streaming.load import load_continuously
from tickfold.workspace import Workspace

_COMMAND_MODULES = (
    *(loads, periods, equities, links, repairs, layout),
    *(audits, estimates, views, streams, prices, stages),
)

# Always required on the command line, so a job never deletes data for a default period.
_REQUIRED_OPTIONS = ("start", "end")


def load_database(
    spark: SparkSession,
    settings: str,
    source_schema: str,
    target_schema: str,
    sources: tuple[str, ...] = DAILY_TABLES,
) -> None:
    """Load missing dates from the source database schema into the target schema.

    The settings are a JSON file with the fields of a Connection, and optionally "names", which
    maps table names to the fields of a Naming.
    """
    connection, names = _load_database_settings(settings)
    load_between_schemas(
        spark, connection, source_schema, target_schema, sources, names
    )


def load_database_dimension(
    spark: SparkSession, settings: str, source_schema: str, target_schema: str
) -> None:
    """Denormalize the source schema's master tables into the target schema's dimension table.

    The settings are the same as for load_database.
    """
    connection, names = _load_database_settings(settings)
    source = DatabaseSchema(spark, connection, source_schema, names)
    load_dimension(source, DatabaseSchema(spark, connection, target_schema, names))


def flatten_database_dimension(
    spark: SparkSession, settings: str, source_schema: str, target_schema: str
) -> None:
    """Like load_database_dimension, but push the joins and inserts down to the database.

    The settings are the same as for load_database.
    """
    connection, names = _load_database_settings(settings)
    source = DatabaseSchema(spark, connection, source_schema, names)
    flatten_in_database(source, DatabaseSchema(spark, connection, target_schema, names))


def migrate_database(
    spark: SparkSession,
    settings: str,
    source_schema: str,
    target_schema: str,
    start: str,
    end: str,
) -> None:
    """Run the full migration of a period from the source database schema to the target schema.

    The settings are the same as for load_database.
    """
    period, (connection, names) = Period(start, end), _load_database_settings(settings)
    source = DatabaseSchema(spark, connection, source_schema, names)
    run_migration(
        source, DatabaseSchema(spark, connection, target_schema, names), period
    )


def _load_database_settings(path: str) -> tuple[Connection, dict[str, Naming]]:
    config = json.loads(Path(path).read_text())
    names = {
        table: Naming(**naming) for table, naming in config.pop("names", {}).items()
    }
    return Connection(**config), names


def load_csv(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    folder: str,
    types: str,
    table: str = "instrument_daily",
) -> None:
    """Load a folder of CSV files as one delivery of a daily table, unless it is already loaded.

    The types are a DDL schema string, such as "id bigint, instrument_id bigint, trade_date date".
    """
    workspace = Workspace(spark, data_dir, target_dir)
    delivery = Delivery(folder.rstrip("/"), folder)
    load_delivery(delivery, table, types, workspace.members, workspace.warehouse)


def watch(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    inbox: str,
    sources: tuple[str, ...] = DAILY_TABLES,
    every: str | None = None,
) -> None:
    """Load new Parquet files from the inbox, which has one subfolder per source.

    Given an interval such as "5 minutes", keep polling for new files.
    """
    workspace = Workspace(spark, data_dir, target_dir)
    inboxes = {source: Inbox(f"{inbox}/{source}") for source in sources}
    load_continuously(
        inboxes, lambda: Workspace(spark, data_dir).members, workspace.warehouse, every
    )


def show_journal(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return the load journal: cell counts by run, date, source and delivery."""
    return Warehouse(spark, target_dir).read(JOURNAL)


def roll_back_delivery(
    spark: SparkSession, target_dir: str, source: str, delivery: str
) -> None:
    """Delete the dates loaded from a bad delivery, so the next load backfills them without it.

    Use show_journal to look up delivery numbers.
    """
    rollback.roll_back_delivery(Warehouse(spark, target_dir), source, int(delivery))


def list_unused_folders(spark: SparkSession, target_dir: str) -> None:
    """Print the data folders that the latest warehouse version does not reference.

    They contain superseded rows, or the output of failed or in-progress runs.
    """
    for folder in Warehouse(spark, target_dir).unused_folders():
        print(folder)


def get_commands() -> dict[str, Callable]:
    """Return all commands, keyed by name."""
    query_commands = {
        name: function
        for module in _COMMAND_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
    cli_commands = (
        *(
            load_database,
            load_database_dimension,
            flatten_database_dimension,
            migrate_database,
        ),
        *(load_csv, watch, show_journal, roll_back_delivery, list_unused_folders),
    )
    return query_commands | {function.__name__: function for function in cli_commands}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickfold", description="Run a job or a report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_commands().items():
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        command.set_defaults(function=function, output=None)
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(command, parameter)
        if signature.return_annotation is not None:
            command.add_argument(
                "--output", help="a new folder for the result, as Parquet"
            )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty or parameter.name in _REQUIRED_OPTIONS:
        command.add_argument(flag, required=True)
    elif default is None:
        command.add_argument(flag)
    elif isinstance(default, tuple):
        command.add_argument(
            flag, nargs="*", default=default, help=f"default: {' '.join(default)}"
        )
    else:
        command.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output")
    handler = logging.StreamHandler(sys.stdout)
    log.addHandler(handler)
    log.setLevel(logging.INFO)
    try:
        result = function(build_session(), **options)
    finally:
        log.removeHandler(handler)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show()
