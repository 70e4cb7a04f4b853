"""The command line: ``python -m eventdock <command>``, or this file under ``spark-submit``."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from eventdock import plans
from eventdock.batch.archive import ArchivedTable
from eventdock.batch.backfill import backfill
from eventdock.batch.compaction import compact
from eventdock.batch.erasure import erase_users
from eventdock.batch.recovery import recover_quarantined_rows
from eventdock.operators.quality import DEFAULT_RULES, Rule
from eventdock.operators.synthesis import LATE_SHARE, Traffic, demo_catalog
from eventdock.reports import loader_health, table_audits
from eventdock.schema import TRIGGER_SECONDS
from eventdock.session import build_session
from eventdock.sources.database import DatabaseSettings, DatabaseTable
from eventdock.sources.event_table import EventTable
from eventdock.sources.landing import (
    ROWS_PER_FILE,
    read_landing,
    reread_by_header,
    write_landing,
)
from eventdock.sources.metrics_log import MetricsLog
from eventdock.sources.quarantine import read_quarantine
from eventdock.sources.target import EventTarget
from eventdock.streaming.dedup import WATERMARK
from eventdock.streaming.generator import start_generator
from eventdock.streaming.load import DEDUP_MODES, LoadSettings, reset_load, run_load
from eventdock.streaming.queries import TRIGGER_UNTIL_DRAINED
from eventdock.workspace import new_run_folder, written

# Credentials come from the environment, so that they stay out of process lists and shell history.
CREDENTIAL_VARIABLES = {
    "user": "EVENTDOCK_DB_USER",
    "password": "EVENTDOCK_DB_PASSWORD",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("eventdock").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of :mod:`eventdock.plans`, by name."""
    names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "eventdock.plans.")
    )
    return {
        name: function
        for module in map(import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream landed CSV files into the event table."""
    settings = LoadSettings.under(
        options.state,
        trigger_seconds=(
            TRIGGER_UNTIL_DRAINED if options.once else options.trigger_seconds
        ),
        dedup=options.dedup,
        watermark=options.watermark,
        rules=[*DEFAULT_RULES, *options.rule],
        keep_sign=options.keep_sign,
        keep_raw=options.keep_raw,
        **{
            name: folder
            for name in ("checkpoint_dir", "quarantine_dir", "metrics_dir")
            if (folder := getattr(options, name))
        },
    )
    run_load(
        spark,
        options.landing,
        _build_target(spark, options),
        settings,
        options.run_seconds,
        options.max_files_per_trigger,
        options.health_dir,
    )


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish sound events to a landing folder at a steady rate."""
    now = datetime.now(timezone.utc)
    seed = int(now.timestamp()) if options.seed is None else options.seed
    with start_generator(
        spark.read.parquet(options.catalog) if options.catalog else demo_catalog(spark),
        Traffic(now, seed, options.events_per_second),
        options.landing,
        new_run_folder(spark, "generator"),
        options.rows_per_file,
        options.late_share,
    ) as generator:
        generator.wait(options.run_seconds)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit the event table, and check it against a metrics log."""
    events = _build_target(spark, options).read()
    reports = [table_audits.audit(events)]
    if options.metrics_dir:
        lines = MetricsLog(spark, options.metrics_dir).lines()
        reports += [
            loader_health.reconcile_row_counts(events, lines),
            loader_health.summarize_batch_health(lines),
        ]
    for report in reports:
        report.show(truncate=False)


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the event table if it is missing."""
    _build_target(spark, options).create()


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Empty the event table, for a full reload with a new state folder."""
    target = _build_target(spark, options)
    reset_load(spark, target, LoadSettings.under(options.new_state), options.new_state)
    print(f"The table is empty. Load with --state {options.new_state} from now on.")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a backlog of CSV files into a Parquet event table, and exit."""
    table = EventTable(spark, options.table)
    table.create()
    rules = [*DEFAULT_RULES, *options.rule]
    read = reread_by_header if options.misread_files else read_landing
    added = backfill(options.landing, table, options.quarantine_dir, rules, read)
    print(f"Added {added.count()} events.")


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair quarantined rows, and add those that then pass to a Parquet event table."""
    added = recover_quarantined_rows(
        read_quarantine(spark, options.rejected),
        spark.read.parquet(options.catalog),
        EventTable(spark, options.table),
        options.quarantine_dir,
        [*DEFAULT_RULES, *options.rule],
    )
    print(f"Recovered {added.count()} events.")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of a Parquet event table."""
    print(f"Compacted {len(compact(EventTable(spark, options.table)))} dates.")


def _retired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that a Parquet event table no longer uses."""
    for path in EventTable(spark, options.table).swaps.leftovers():
        print(path)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the events before a cutoff from a Parquet event table to its archive."""
    both = _build_target(spark, options)
    if not isinstance(both, ArchivedTable):
        raise SystemExit("This needs --table, --archive and --cutoff.")
    both.create()
    print(f"Archived {both.move_old().count()} events.")


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase users from a Parquet event table and a quarantine."""
    users = spark.read.parquet(options.users)
    table = EventTable(spark, options.table)
    superseded = erase_users(users, table, options.quarantine_dir)
    print("To complete the erasure, delete these folders:", *superseded, sep="\n")


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the event table to a plain Parquet folder."""
    print(
        f"Copied {written(_build_target(spark, options).read(), options.output).count()} events."
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the event table as landing CSV files."""
    write_landing(
        _build_target(spark, options).read(), options.landing, options.rows_per_file
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job over a folder of datasets."""
    result = jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_target(spark: SparkSession, options: argparse.Namespace) -> EventTarget:
    if options.archive or options.cutoff:
        if not (options.table and options.archive and options.cutoff):
            raise SystemExit("--table, --archive and --cutoff go together.")
        tables = EventTable(spark, options.table), EventTable(spark, options.archive)
        return ArchivedTable(*tables, options.cutoff)
    if options.table:
        return EventTable(spark, options.table)
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    settings = DatabaseSettings(
        options.jdbc_url,
        options.jdbc_schema,
        options.jdbc_table,
        credentials,
        options.jdbc_writers,
        options.jdbc_batch_size,
    )
    return DatabaseTable(spark, settings)


def _rule(text: str) -> Rule:
    code, _, condition = text.partition(":")
    if not code.isidentifier() or not condition.strip():
        raise argparse.ArgumentTypeError(f"expected CODE:CONDITION, not {text!r}")
    return Rule(code, condition)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventdock")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = function.__name__.lstrip("_")
        about = function.__doc__
        subparser = commands.add_parser(
            name, help=about, description=about, parents=parents
        )
        subparser.set_defaults(command=function)
        return subparser.add_argument

    target = argparse.ArgumentParser(add_help=False)
    either = target.add_mutually_exclusive_group(required=True)
    either.add_argument("--table", help="folder of a Parquet event table")
    either.add_argument("--jdbc-url", help="address of a PostgreSQL or Derby database")
    target.add_argument("--archive", help="folder of the Parquet table's archive")
    target.add_argument(
        "--cutoff", type=_instant, help="earlier events belong in the archive"
    )
    target.add_argument("--jdbc-schema", default=DatabaseSettings.schema)
    target.add_argument("--jdbc-table", default=DatabaseSettings.table)
    target.add_argument("--jdbc-writers", type=int, default=DatabaseSettings.writers)
    target.add_argument(
        "--jdbc-batch-size", type=int, default=DatabaseSettings.batch_size
    )

    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument("--landing", required=True, help="the landing folder")
    timed.add_argument(
        "--run-seconds", type=float, default=0, help="by default, run until killed"
    )

    validated = argparse.ArgumentParser(add_help=False)
    validated.add_argument(
        "--rule",
        type=_rule,
        action="append",
        default=[],
        metavar="CODE:CONDITION",
        help="also reject cleaned rows for which this SQL condition is true; may be repeated",
    )

    option = command(_load, timed, target, validated)
    option(
        "--state", required=True, help="folder for checkpoint, quarantine and metrics"
    )
    for name in ("checkpoint", "quarantine", "metrics"):
        option(f"--{name}-dir", help=f"keep the {name} here instead")
    option(
        "--health-dir",
        help="sample the load's health into this folder, and warn of trouble",
    )
    option("--trigger-seconds", type=float, default=TRIGGER_SECONDS)
    option("--once", action="store_true", help="load what has landed, and exit")
    option("--max-files-per-trigger", type=int)
    option("--dedup", choices=DEDUP_MODES, default=LoadSettings.dedup)
    option("--watermark", default=WATERMARK, help="for --dedup within_watermark")
    option("--keep-sign", action="store_true", help="reject negative money")
    option(
        "--keep-raw", action="store_true", help="keep delivered text in the quarantine"
    )

    option = command(_generate, timed)
    option("--catalog", help="Parquet file of products; by default, a demo catalog")
    option("--events-per-second", type=int, default=Traffic.events_per_second)
    option("--rows-per-file", type=int, default=ROWS_PER_FILE)
    option("--late-share", type=float, nargs="?", const=LATE_SHARE, default=0)
    option("--seed", type=int, help="by default, a new one for each run")

    command(_setup, target)
    command(_archive, target)
    command(_audit, target)("--metrics-dir")
    command(_reset, target)("--new-state", required=True)
    command(_snapshot, target)("--output", required=True, help="a new folder")
    command(_compact)("--table", required=True)
    command(_retired)("--table", required=True)

    option = command(_export, target)
    option("--landing", required=True)
    option("--rows-per-file", type=int, default=ROWS_PER_FILE)

    option = command(_backfill, validated)
    for name in ("--landing", "--table", "--quarantine-dir"):
        option(name, required=True)
    option(
        "--misread-files",
        action="store_true",
        help="read odd files by their own headers",
    )

    option = command(_erase)
    option(
        "--users", required=True, help="Parquet file or folder with a user_id column"
    )
    for name in ("--table", "--quarantine-dir"):
        option(name, required=True)

    option = command(_recover, validated)
    option("--rejected", required=True, help="the quarantine to recover from")
    option(
        "--catalog", required=True, help="Parquet file of products, for missing prices"
    )
    option("--table", required=True)
    option(
        "--quarantine-dir",
        required=True,
        help="another folder, for rows that still fail",
    )

    option = command(_run)
    option("job", choices=sorted(jobs()), metavar="job", help="one of %(choices)s")
    option("--data", required=True, help="folder of the Parquet datasets")
    option(
        "--output",
        help="write the result to this new folder instead of showing its top",
    )
    return parser


if __name__ == "__main__":
    main()
