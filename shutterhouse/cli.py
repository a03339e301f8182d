"""Import feeds, load and repair the warehouse, or run a built-in job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shutterhouse.errors import ShutterhouseError
from shutterhouse.frames import create_local_df
from shutterhouse.operators.calendar import DaySpan
from shutterhouse.plans.ingest.run import run_ingest
from shutterhouse.plans.ingest.waiting import PENDING_TABLES
from shutterhouse.plans.installation import run_day
from shutterhouse.plans.quality.audit import audit_tables
from shutterhouse.plans.warehouse import corrections, erasure
from shutterhouse.plans.warehouse.run import run_warehouse
from shutterhouse.schemas.feeds import FEEDS, QUARANTINE
from shutterhouse.schemas.logs import DELIVERY_LOG, LOAD_LOG, VIOLATIONS
from shutterhouse.schemas.operational import (
    ALBUM_LINKS,
    MEDIAFILES,
    OPERATIONAL_TABLES,
    USERS,
)
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import EPOCH, WAREHOUSE_TABLES
from shutterhouse.session import build_session
from shutterhouse.sources import staging
from shutterhouse.sources.csv_feeds import Delivery
from shutterhouse.sources.jdbc import SourceDatabase, read_database
from shutterhouse.sources.store import Store, count_rows
from shutterhouse.streaming import imports, matching, monitoring, uploads, users

log = logging.getLogger(__name__)

# Maps each JDBC credential property to the environment variable that supplies it.
CREDENTIAL_ENV_VARS = {
    "user": "SHUTTERHOUSE_DB_USER",
    "password": "SHUTTERHOUSE_DB_PASSWORD",
}

_JOB_PACKAGES = (
    "ingest",
    "warehouse",
    "history",
    "quality",
    "upkeep",
    "reports",
    "duplicates",
    "estimates",
    "models",
)
_DATA_TABLES = (*OPERATIONAL_TABLES, *WAREHOUSE_TABLES)
_ALL_TABLES = (
    *_DATA_TABLES,
    *(QUARANTINE, DELIVERY_LOG, LOAD_LOG, VIOLATIONS, *PENDING_TABLES.values()),
    *(
        imports.NEW_FILES,
        imports.NEW_TAG_LINKS,
        matching.PENDING_ROWS,
        matching.LIST_MATCHES,
    ),
    *(monitoring.FEED_QUALITY, uploads.SEEN_UPLOADS, uploads.DAILY_UPLOADS),
    *(users.LIVE_DIM_USER, users.PREFERENCE_EVENTS),
)
_MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shutterhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.command(spark, args)
    except ShutterhouseError as error:
        log.error("%s", error)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every `jobs` module, keyed by name."""
    modules = [
        importlib.import_module(f"shutterhouse.plans.{name}.jobs")
        for name in _JOB_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a delivery of CSV feeds into the operational tables."""
    delivery = _resolve_delivery(args)
    target = args.operational
    return run_ingest(spark, delivery, target, args.load_time, strict=args.strict)


def _cycle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a delivery, and then load the warehouse from the operational tables."""
    folders = args.operational, args.warehouse
    return run_day(
        spark, _resolve_delivery(args), *folders, args.date, strict=args.strict
    )


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract the operational tables from the source database into a staging area."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = SourceDatabase(args.url, credentials, args.schema, args.connections)
    staging_store = Store(spark, args.staging)
    staging.stage_extract(staging_store, read_database(spark, database, args.date))
    return count_rows(
        staging.staged_extract(staging_store, args.date).tables, "row_count"
    )


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run, resume or rerun the warehouse load for one date."""
    return run_warehouse(
        _open_source(spark, args),
        args.warehouse,
        args.date,
        epoch=args.epoch,
        audit=not args.no_audit,
    )


def _restate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute finalized dates in the user snapshot or the album snapshot."""
    warehouse = Store(spark, args.warehouse)
    dates = DaySpan(args.since, args.date)
    source = _open_source(spark, args)
    if args.albums:
        return corrections.restate_albums(
            warehouse, source[ALBUM_LINKS], source[MEDIAFILES], dates
        )
    return corrections.restate_activity(warehouse, source[MEDIAFILES], dates)


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the files, albums and tags that high-water-mark loads skipped."""
    warehouse = Store(spark, args.warehouse)
    return corrections.repair_gaps(warehouse, _open_source(spark, args), args.date)


def _erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Anonymize deleted users in the warehouse and list superseded folders that must be deleted."""
    warehouse = Store(spark, args.warehouse)
    folders = erasure.anonymize_deleted_users(
        warehouse, _open_source(spark, args)[USERS]
    )
    log.warning(
        "The erasure is complete once these %d folders are deleted.", len(folders)
    )
    return create_local_df(
        spark, [(folder,) for folder in folders], "superseded_folder string"
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a full audit of all stored operational or warehouse tables."""
    store = Store(spark, args.store)
    return audit_tables(store, store.read_all(_stored(store, _DATA_TABLES)))


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a stored table's small files and log the folders it no longer references."""
    store = Store(spark, args.store)
    requested_tables = [table for table in _ALL_TABLES if table.name == args.table]
    (table,) = _stored(store, requested_tables)
    store[table].compact()
    for folder in store[table].unused_folders():
        log.info("No longer used: %s", folder)
    return count_rows(store.read_all([table]), "row_count")


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the tables of a store with Spark SQL."""
    store = Store(spark, args.store)
    for table in _stored(store, _ALL_TABLES):
        store.read(table).createOrReplaceTempView(table.name)
    return spark.sql(args.statement)


def _job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in job on a data folder."""
    return discover_jobs()[args.name](spark, args.data)


def _resolve_delivery(args: Arguments) -> Delivery:
    selected_feeds = [feed for feed in FEEDS if feed.name == args.only]
    return dict.fromkeys(selected_feeds, args.feeds) or args.feeds


def _stored(store: Store, tables: Sequence[Table]) -> list[Table]:
    committed_tables = [table for table in tables if store[table].last_commit().number]
    if not committed_tables:
        raise ShutterhouseError(f"{store.root} holds none of the tables asked for.")
    return committed_tables


def _open_source(spark: SparkSession, args: Arguments) -> Mapping[Table, DataFrame]:
    """Read the source. Reject an empty one (e.g. a wrong path), as it would flag all rows deleted."""
    if args.staging:
        tables = staging.staged_extract(Store(spark, args.staging), args.date).tables
    else:
        tables = Store(spark, args.operational).read_all(OPERATIONAL_TABLES)
    if tables[USERS].isEmpty():
        raise ShutterhouseError(f"The source has no users for {args.date}.")
    return tables


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc)
    parser = argparse.ArgumentParser(prog="shutterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return subparser

    def add_date_option(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--date", type=date.fromisoformat, default=now.date(), help="run date"
        )
        return subparser

    def add_warehouse_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = add_date_option(add_command(name, command, "warehouse"))
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--operational", help="read the tables that `import` keeps here"
        )
        source_group.add_argument(
            "--staging", help="read the run date that `extract` staged here"
        )
        return subparser

    def add_import_command(
        name: str, command: Command, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command, "feeds", "operational", *folders)
        subparser.add_argument(
            "--strict", action="store_true", help="stop on the first invalid row"
        )
        subparser.add_argument(
            "--only",
            choices=[feed.name for feed in FEEDS],
            help="the path holds just this feed",
        )
        return subparser

    import_parser = add_import_command("import", _import)
    import_parser.add_argument("--load-time", type=datetime.fromisoformat, default=now)
    add_date_option(add_import_command("cycle", _cycle, "warehouse"))

    extract_parser = add_date_option(add_command("extract", _extract, "staging"))
    extract_parser.add_argument(
        "--url", required=True, help="JDBC address of the database"
    )
    extract_parser.add_argument("--schema")
    extract_parser.add_argument(
        "--connections", type=int, default=SourceDatabase.connections
    )

    load_parser = add_warehouse_command("load", _load)
    load_parser.add_argument(
        "--epoch", type=date.fromisoformat, default=EPOCH, help="calendar start"
    )
    load_parser.add_argument("--no-audit", action="store_true")

    restate_parser = add_warehouse_command("restate", _restate)
    restate_parser.add_argument("--since", type=date.fromisoformat, required=True)
    restate_parser.add_argument(
        "--albums", action="store_true", help="the album snapshot instead"
    )

    add_warehouse_command("repair", _repair)
    add_warehouse_command("erase", _erase)
    add_command("audit", _audit, "store")
    add_command("compact", _compact, "store").add_argument("table")
    add_command("sql", _sql, "store").add_argument("statement")
    add_command("job", _job, "data").add_argument(
        "name", choices=sorted(discover_jobs())
    )
    return parser
