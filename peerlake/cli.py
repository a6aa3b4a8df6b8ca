"""Command-line interface. Exits with status 1 on rejected input or a reconciliation mismatch."""

import argparse
import inspect
import logging
import os
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, Row, SparkSession

from peerlake import Warehouse, build_session, defaults, read_tables
from peerlake.changes.calls import CALL_RESULTS, replay_review_calls
from peerlake.changes.lookups import keep_lookups
from peerlake.changes.single import record_autograder_event, record_review_event
from peerlake.functions.events import time_of_day
from peerlake.loading.backup import export_tables, restore_tables
from peerlake.loading.loaders import load_csv, load_dataset, load_with_quarantine
from peerlake.loading.reconciliation import reconcile_deliveries
from peerlake.maintenance.erasure import erase_inactive_peers
from peerlake.maintenance.monthly import MonthlyArchive
from peerlake.maintenance.pseudonyms import pseudonymise_tables
from peerlake.maintenance.repair import REMOVED_ROWS, repair_tables
from peerlake.maintenance.replication import sync_replica
from peerlake.plans.nightly import NightlyRefresh
from peerlake.plans.publishing import REPORTS, publish_reports
from peerlake.registry import ready_made_queries
from peerlake.schema import SCHEMAS, STAGE_STATES, STORED_TABLES, TimeOfDay
from peerlake.sources.csv_export import current_export, save_csv

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100

# Read the key from the environment, as a command-line argument would show in the process list.
_RELEASE_KEY_ENV_VAR = "PEERLAKE_RELEASE_KEY"

_TYPE_PARSERS = {
    str: str,
    int: int,
    TimeOfDay: time_of_day,
    date: date.fromisoformat,
    bool: {"true": True, "false": False}.__getitem__,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("peerlake").setLevel(logging.INFO)
    if args.run is None:
        for name, query in ready_made_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(args.master)
    return args.run(spark, args) or 0


def _query(spark: SparkSession, args: Arguments) -> None:
    query = ready_made_queries()[args.name]
    parameters = {name: _parse_parameter(query, name, text) for name, text in args.set}
    result = query(spark, args.tables, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _init(spark: SparkSession, args: Arguments) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.copy_from(read_tables(spark, args.tables))
    keep_lookups(warehouse)


def _load_csv(spark: SparkSession, args: Arguments) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    options = (args.sep, args.multiline, args.retry, args.allow_orphans)
    load_result = load_csv(warehouse, args.table, args.path, *options)
    return _show_rejected(load_result.refused)


def _load_dataset(spark: SparkSession, args: Arguments) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    load_args = (warehouse, args.landing, args.sep, dict(args.rename))
    if args.quarantine:
        return _show_rejected(
            load_with_quarantine(*load_args).where("result <> 'loaded'")
        )
    return _show_rejected(load_dataset(*load_args, args.retry).where("NOT loaded"))


def _reconcile(spark: SparkSession, args: Arguments) -> int:
    tables = read_tables(spark, args.tables)
    file_renames = dict(args.rename)
    files, mismatches = reconcile_deliveries(
        tables, args.landings, args.output, args.sep, file_renames
    )
    _show(files.orderBy("path"))
    return _show_rejected(mismatches)


def _save_csv(spark: SparkSession, args: Arguments) -> None:
    df = read_tables(spark, args.tables)[args.table]
    print(save_csv(df, args.table, args.path, args.sep))


def _backup(spark: SparkSession, args: Arguments) -> None:
    export_tables(read_tables(spark, args.tables), args.path, args.sep)


def _restore(spark: SparkSession, args: Arguments) -> None:
    restore_tables(Warehouse(spark, args.warehouse), args.path, args.sep)


def _apply_calls(spark: SparkSession, args: Arguments) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    replay_review_calls(warehouse, _read_calls(spark, args.calls))
    _show(warehouse.snapshot()[CALL_RESULTS].groupBy("stage", "result").count())


def _record_review(spark: SparkSession, args: Arguments) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    event = (args.task, args.state, args.time, args.date)
    return _show_outcome(
        record_review_event(warehouse, args.peer, args.reviewer, *event)
    )


def _record_autograder(spark: SparkSession, args: Arguments) -> int:
    event = (args.peer, args.task, args.state, args.time, args.date)
    return _show_outcome(
        record_autograder_event(Warehouse(spark, args.warehouse), *event)
    )


def _show_outcome(outcome: Row) -> int:
    if outcome.new_id is None:
        print(f"refused: {outcome.result}")
        return 1
    print(
        f"{outcome.result}: check {outcome.check_id}, {outcome.stage} event {outcome.new_id}"
    )
    return 0


def _publish(spark: SparkSession, args: Arguments) -> None:
    tables = read_tables(spark, args.tables)
    parameters = _parse_report_parameters(args)
    _show(publish_reports(tables, args.output, args.report, parameters))


def _nightly(spark: SparkSession, args: Arguments) -> None:
    refresh = NightlyRefresh(
        Warehouse(spark, args.warehouse),
        args.run_id,
        args.landing,
        _read_calls(spark, args.calls),
        args.output,
        args.sep,
        args.settled_before,
        _parse_report_parameters(args),
    )
    _show(refresh.run())


def _repair(spark: SparkSession, args: Arguments) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    repair_tables(warehouse, args.settled_before)
    _show(warehouse.snapshot()[REMOVED_ROWS].groupBy("table_name", "reason").count())


def _erase(spark: SparkSession, args: Arguments) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    _show(erase_inactive_peers(warehouse, args.since, args.sep))


def _archive(spark: SparkSession, args: Arguments) -> None:
    archive = MonthlyArchive(spark, args.output)
    archive.write(read_tables(spark, args.tables), args.month)
    _show(archive.contents().orderBy("year_month", "table_name"))


def _sync(spark: SparkSession, args: Arguments) -> None:
    source = read_tables(spark, args.tables)
    replica = Warehouse(spark, args.warehouse)
    changes = sync_replica(source, replica, args.output).keys()
    _show(changes.groupBy("table_name", "change_type").count())


def _pseudonymise(spark: SparkSession, args: Arguments) -> None:
    if not (key := os.environ.get(_RELEASE_KEY_ENV_VAR)):
        raise SystemExit(
            f"set {_RELEASE_KEY_ENV_VAR} to the secret key of this release"
        )
    tables = read_tables(spark, args.tables)
    pseudonymise_tables(tables, args.output, key, args.min_group)
    print(current_export(spark, args.output))


def _read_calls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["review_calls"]).parquet(path)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_rejected(rejected_df: DataFrame) -> int:
    if rejected_df.isEmpty():
        return 0
    _show(rejected_df)
    return 1


def _parse_parameter(function: Callable, name: str, text: str) -> Any:
    """Parse ``text`` as the type that ``function`` declares for its parameter ``name``."""
    annotation = inspect.get_annotations(function).get(name)
    param_type = next(iter(get_args(annotation)), annotation)
    try:
        return _TYPE_PARSERS[param_type](text)
    except (KeyError, ValueError):
        raise SystemExit(f"{function.__name__} takes no {name}={text}") from None


def _parse_report_parameters(args: Arguments) -> dict[str, dict[str, Any]]:
    parameters = defaultdict(dict)
    for key, text in args.set:
        report, _, name = key.partition(".")
        if report not in REPORTS:
            raise SystemExit(
                f"unknown report {report!r}; write --set REPORT.NAME=VALUE"
            )
        parameters[report][name] = _parse_parameter(REPORTS[report], name, text)
    return dict(parameters)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignment_spec = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    arg_specs = {
        "name": {
            "choices": ready_made_queries(),
            "metavar": "name",
            "help": "one from the list",
        },
        "table": {
            "choices": STORED_TABLES,
            "metavar": "table",
            "help": "one of the stored tables",
        },
        "tables": {"help": "a warehouse, or a folder of <table>.parquet"},
        "warehouse": {"help": "the warehouse's folder, made if it is missing"},
        "landing": {
            "help": "a folder of CSV files, or of one numbered such folder per delivery"
        },
        "landings": {"nargs": "+", "help": "one or more landing folders"},
        "--min-group": {
            "type": int,
            "default": 5,
            "help": "the fewest peers to a time of birth",
        },
        "calls": {"help": "Parquet files of review calls"},
        "path": {"help": "where the CSV files lie"},
        "output": {"help": "the folder to publish in"},
        "run_id": {"help": "the run's name, such as its date; repeat it to resume"},
        "peer": {"help": "the peer whose work is checked"},
        "task": {"help": "the task's title"},
        "state": {"choices": STAGE_STATES},
        "time": {"type": time_of_day, "help": "the time of day, such as 17:50"},
        "reviewer": {"help": "the checking peer"},
        "since": {
            "type": date.fromisoformat,
            "help": "peers active on or after this day stay",
        },
        "--month": {
            "action": "append",
            "help": "replace only this yyyy-MM; may be repeated",
        },
        "--allow-orphans": {"action": "store_true", "help": "do not check references"},
        "--date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "by default today",
        },
        "--multiline": {
            "action": "store_true",
            "help": "allow line breaks in quoted fields",
        },
        "--retry": {
            "action": "store_true",
            "help": "judge unchanged refused files again",
        },
        "--sep": {"default": defaults.DELIMITER, "help": "the CSV delimiter"},
        "--set": {
            **assignment_spec,
            "help": "a parameter; for reports, NAME is REPORT.PARAMETER",
        },
        "--rename": {
            **assignment_spec,
            "help": "a delivered file name and the <table>.csv it means",
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
        "--report": {
            "action": "append",
            "choices": REPORTS,
            "metavar": "NAME",
            "help": "publish only this report; may be repeated",
        },
        "--quarantine": {
            "action": "store_true",
            "help": "set bad lines aside and load the rest",
        },
        "--settled-before": {
            "type": date.fromisoformat,
            "default": defaults.LEDGER_SETTLED_BEFORE,
            "help": "the ledger already holds the points of checks before this day",
        },
    }
    commands = [
        ("list", None, "", "list the ready-made queries"),
        ("query", _query, "name tables --set --output", "run a ready-made query"),
        ("init", _init, "warehouse tables", "copy tables into a warehouse"),
        (
            "load-csv",
            _load_csv,
            "warehouse table path --sep --multiline --retry --allow-orphans",
            "append a CSV file to a table",
        ),
        (
            "load-dataset",
            _load_dataset,
            "warehouse landing --sep --rename --quarantine --retry",
            "load deliveries of ten CSV files",
        ),
        (
            "reconcile",
            _reconcile,
            "tables output landings --sep --rename",
            "find delivered lines that are absent or stored with other values",
        ),
        ("save-csv", _save_csv, "tables table path --sep", "export a table"),
        ("backup", _backup, "tables path --sep", "export all tables"),
        (
            "restore",
            _restore,
            "warehouse path --sep",
            "restore all tables from a backup",
        ),
        (
            "apply-calls",
            _apply_calls,
            "warehouse calls",
            "record review and autograder calls",
        ),
        (
            "record-review",
            _record_review,
            "warehouse peer reviewer task state time --date",
            "record one review event",
        ),
        (
            "record-autograder",
            _record_autograder,
            "warehouse peer task state time --date",
            "record one autograder event",
        ),
        (
            "repair",
            _repair,
            "warehouse --settled-before",
            "remove faulty rows, settle the ledger",
        ),
        ("erase", _erase, "warehouse since --sep", "erase inactive peers"),
        (
            "archive",
            _archive,
            "tables output --month",
            "archive checks and logs by month",
        ),
        (
            "sync",
            _sync,
            "tables warehouse output",
            "make a warehouse equal other tables",
        ),
        (
            "pseudonymise",
            _pseudonymise,
            "tables output --min-group",
            f"write a copy without names, under the key in {_RELEASE_KEY_ENV_VAR}",
        ),
        (
            "publish",
            _publish,
            "tables output --report --set",
            "publish the standard reports",
        ),
        (
            "nightly",
            _nightly,
            "warehouse run_id landing calls output --sep --settled-before --set",
            "load, apply calls, audit, publish and export",
        ),
    ]
    parser = argparse.ArgumentParser(prog="peerlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, handler, arg_names, help_text in commands:
        subparser = subparsers.add_parser(
            command, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    return parser
