"""Orchestrate the daily load of the warehouse tables."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.errors import RunOrderError
from shutterhouse.frames import create_local_df
from shutterhouse.operators.calendar import DaySpan, get_date_key, pending_dates
from shutterhouse.operators.changes import MODIFYING_ACTIONS, INSERTED
from shutterhouse.plans.quality.audit import report_violations
from shutterhouse.plans.steps import Steps, run_series, run_steps
from shutterhouse.plans.warehouse import dimensions, facts
from shutterhouse.schemas.collections import ALBUM, TAG, Collection
from shutterhouse.schemas.logs import LOAD_LOG
from shutterhouse.schemas.operational import (
    ALBUM_LINKS,
    ALBUMS,
    DUPLICATES,
    MEDIAFILES,
    OPERATIONAL_TABLES,
    PREFERENCES,
    TAG_LINKS,
    TAGS,
    USERS,
)
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import (
    CURRENT_VERSION_PARTITIONS,
    DIM_ALBUM,
    DIM_DATE,
    DIM_MEDIAFILE,
    DIM_TAG,
    DIM_USER,
    DIM_USER_PREFERENCES,
    EPOCH,
    FACT_ALBUM_STATS,
    FACT_DUPLICATES,
    FACT_MEDIAFILE_ACTIVITY,
    FACT_TAGGING_ACTIVITY,
    TAG_ADDED,
    TAG_BRIDGE,
    TAG_REMOVED,
    WAREHOUSE_TABLES,
)
from shutterhouse.sources.extracts import ExtractArchive
from shutterhouse.sources.store import Store

log = logging.getLogger(__name__)

# The operational tables that each load reads directly.
_SOURCES = {
    DIM_USER: {USERS},
    DIM_DATE: set(),
    DIM_MEDIAFILE: {MEDIAFILES},
    DIM_ALBUM: {ALBUMS},
    DIM_TAG: {TAGS},
    DIM_USER_PREFERENCES: {PREFERENCES},
    TAG_BRIDGE: {TAG_LINKS, MEDIAFILES},
    FACT_ALBUM_STATS: {ALBUM_LINKS, MEDIAFILES},
    FACT_MEDIAFILE_ACTIVITY: {MEDIAFILES},
    FACT_DUPLICATES: {DUPLICATES, MEDIAFILES},
    FACT_TAGGING_ACTIVITY: set(),
}


def run_warehouse(
    source: Mapping[Table, DataFrame],
    warehouse_dir: str,
    run_date: date,
    *,
    epoch: date = EPOCH,
    audit: bool = True,
    stop_after: Table | None = None,
) -> DataFrame:
    """Load all eleven warehouse tables for `run_date` from the operational tables in `source`.

    Returns the run's metrics. The run is complete once they are written to the `load_log` table.
    To resume after a failure or `stop_after`, call again with the same source and date: tables
    already committed are skipped. The latest date can be rerun, even with changed source data, but
    earlier dates cannot.

    If `audit` is true, the rows written by this run are validated against the schema's constraints,
    and failing rows are appended to the `violations` table. Neither the load nor the audit reads
    fact rows from earlier days or versions closed on those days.
    """
    warehouse = Store(source[USERS].sparkSession, warehouse_dir)
    for table in (*WAREHOUSE_TABLES, LOAD_LOG):
        warehouse[table].create()
    run_store = warehouse.for_run(_get_run_name(warehouse, run_date))
    counts = load_tables(
        run_store, source, run_date, epoch=epoch, stop_after=stop_after
    )
    if audit:
        _audit_run(run_store, run_date)
    run_store[LOAD_LOG].append(_build_load_metrics(run_store, run_date, counts))
    return run_store[LOAD_LOG].read_last_write()


def load_tables(
    warehouse: Store,
    source: Mapping[Table, DataFrame],
    run_date: date,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
    *,
    epoch: date = EPOCH,
    stop_after: Table | None = None,
) -> dict[Table, Counter[str]]:
    """Load `tables` and their dependencies; log and return each table's row counts by action."""
    steps = _DailyLoad(warehouse, source, run_date, epoch).steps(tables)
    return run_steps(warehouse, steps, stop_after)


def open_sources(spark: SparkSession, data_dir: str, *tables: Table) -> ExtractArchive:
    """Open the extracts of the operational tables that these warehouse tables are built from."""
    required = set().union(*(_SOURCES[table] for table in _with_ancestors(tables)))
    return ExtractArchive.open(
        spark, data_dir, *(t for t in OPERATIONAL_TABLES if t in required)
    )


def rebuild(archive: ExtractArchive, *tables: Table) -> Store:
    """Build `tables` in a new warehouse, loading each extract with its date as the run date."""
    warehouse = Store.fresh(archive.spark, "warehouse")
    loads = [
        _DailyLoad(
            warehouse.for_run(str(extract.date)), extract.tables, extract.date, EPOCH
        )
        for extract in archive
    ]
    run_series([(load.store, load.steps(tables)) for load in loads])
    return warehouse


def append_snapshot(
    warehouse: Store, fact: Table, df: DataFrame, days: DaySpan
) -> None:
    """Assign ids to the snapshot rows for new days and append them to the fact table.

    Every task holds rows for every day, so multi-day loads are first rebalanced by `date_key`. This
    keeps the file count proportional to each day's size and still splits large days.
    """
    (entity_fk,), stored = (
        k for k in fact.foreign_keys if k.parent is not DIM_DATE
    ), warehouse[fact]
    rebalanced = df.hint("rebalance", "date_key") if len(days) > 1 else df
    watermarks = (
        warehouse[entity_fk.parent].highest(),
        stored.highest("date_key"),
        stored.highest(),
    )
    stored.append(facts.with_snapshot_ids(rebalanced, entity_fk.column, *watermarks))


def _with_ancestors(tables: Iterable[Table]) -> set[Table]:
    return set().union(*(table.with_ancestors() for table in tables))


def _get_run_name(warehouse: Store, run_date: date) -> str:
    """Build a run name from the date and completed run count, so it is stable across restarts.

    Raises `RunOrderError` if another run is unfinished or a later date is already loaded. Skipping
    an unfinished run would lose the tagging events for any bridge changes it had committed.
    """
    log_commit = warehouse[LOAD_LOG].last_commit()
    name = f"{run_date}#{log_commit.number}"
    started_runs = {warehouse[table].last_commit().run for table in WAREHOUSE_TABLES}
    for other in started_runs - {name, None}:
        if other.endswith(f"#{log_commit.number}"):
            raise RunOrderError(
                f"Run {other} is unfinished; start it again before {run_date}."
            )
        if other.partition("#")[0] > str(run_date):
            raise RunOrderError(
                f"Run {other} is stored, so the earlier {run_date} cannot follow."
            )
    return name


def _read_bridge_since(warehouse: Store, run_date: date) -> DataFrame:
    """Read the bridge's current versions and those closed by runs on or after `run_date`."""
    day = run_date.toordinal()
    return warehouse[TAG_BRIDGE].read_writes_after(
        lambda c: c.counts.get("run_day", day) < day
    )


def _audit_run(run_store: Store, run_date: date) -> None:
    """Validate the rows written by this run and record any violations.

    Appended rows are above their table's high-water marks, so they can only duplicate each other.
    """
    written = {table: run_store[table].read_last_write() for table in WAREHOUSE_TABLES}
    parents = run_store.read_all([DIM_DATE, DIM_MEDIAFILE]) | {
        TAG_BRIDGE: _read_bridge_since(run_store, run_date)
    }
    tables_passing_rules = [
        table
        for table in written
        if not run_store[table].last_commit().counts["breaking_rules"]
    ]
    report_violations(run_store, written, run_date, parents, tables_passing_rules)


def _build_load_metrics(
    run_store: Store, run_date: date, counts: Mapping[Table, Counter[str]]
) -> DataFrame:
    """Build one load log row per table from the counts collected during its write."""
    rows = [
        (
            run_date,
            table.name,
            action_counts[INSERTED],
            sum(action_counts[action] for action in MODIFYING_ACTIONS),
            run_store[table].last_commit().rows,
        )
        for table, action_counts in counts.items()
    ]
    return create_local_df(run_store.spark, rows, LOAD_LOG.ddl).coalesce(1)


@dataclass(frozen=True)
class _DailyLoad:
    """Load steps for a single run. Each step reads stored tables and commits exactly one table."""

    store: Store
    source: Mapping[Table, DataFrame]
    as_of: date
    epoch: date

    def steps(self, tables: Iterable[Table]) -> Steps:
        required = _with_ancestors(tables)
        all_steps = {
            DIM_USER: self._users,
            DIM_DATE: self._calendar,
            DIM_MEDIAFILE: self._mediafiles,
            DIM_ALBUM: partial(self._collection, ALBUM),
            DIM_TAG: partial(self._collection, TAG),
            DIM_USER_PREFERENCES: self._preferences,
            TAG_BRIDGE: self._tag_bridge,
            FACT_ALBUM_STATS: self._album_stats,
            FACT_MEDIAFILE_ACTIVITY: self._mediafile_activity,
            FACT_DUPLICATES: self._duplicates,
            FACT_TAGGING_ACTIVITY: self._tagging_activity,
        }
        return {table: step for table, step in all_steps.items() if table in required}

    def _users(self) -> None:
        stored = self.store[DIM_USER]
        users = self.source[USERS]
        stored.replace(dimensions.load_dim_user(stored.read(), users, stored.highest()))

    def _calendar(self) -> None:
        stored = self.store[DIM_DATE]
        stored.append(dimensions.load_dim_date(stored.read(), self.as_of, self.epoch))

    def _mediafiles(self) -> None:
        stored = self.store[DIM_MEDIAFILE]
        appended = dimensions.load_dim_mediafile(
            stored.read(),
            self.source[MEDIAFILES],
            self.as_of,
            stored.highest(),
            stored.highest("mediafile_id"),
        )
        stored.append(appended)

    def _collection(self, collection: Collection) -> None:
        stored = self.store[collection.dimension]
        source = self.source[collection.table]
        appended = dimensions.load_dim_collection(
            collection,
            stored.read(),
            source,
            self.store.read(DIM_USER),
            self.as_of,
            stored.highest(),
            stored.highest(collection.id_column),
        )
        stored.replace(
            dimensions.flag_deleted(collection, appended, source, self.as_of)
        )

    def _preferences(self) -> None:
        stored = self.store[DIM_USER_PREFERENCES]
        versions = dimensions.load_dim_user_preferences(
            stored.read_slices(CURRENT_VERSION_PARTITIONS),
            self.source[PREFERENCES],
            self.store.read(DIM_USER),
            self.as_of,
            stored.highest(),
        )
        stored.replace_slices(versions, CURRENT_VERSION_PARTITIONS)

    def _tag_bridge(self) -> None:
        stored = self.store[TAG_BRIDGE]
        versions = dimensions.load_tag_bridge(
            stored.read_slices(CURRENT_VERSION_PARTITIONS),
            self.source[TAG_LINKS],
            self.source[MEDIAFILES],
            self.store.read(DIM_MEDIAFILE),
            self.store.read(DIM_TAG),
            self.as_of,
            stored.highest(),
        )
        run_day = F.lit(self.as_of.toordinal()).alias("run_day")
        stored.replace_slices(versions, CURRENT_VERSION_PARTITIONS, [run_day])

    def _album_stats(self) -> None:
        days = self._pending_days(FACT_ALBUM_STATS)
        snapshot = facts.load_fact_album_stats(
            days,
            self.source[ALBUM_LINKS],
            self.source[MEDIAFILES],
            self.store.read(DIM_ALBUM),
            self.store.read(DIM_DATE),
        )
        append_snapshot(self.store, FACT_ALBUM_STATS, snapshot, days)

    def _mediafile_activity(self) -> None:
        days = self._pending_days(FACT_MEDIAFILE_ACTIVITY)
        snapshot = facts.load_fact_mediafile_activity(
            days,
            self.source[MEDIAFILES],
            self.store.read(DIM_USER),
            self.store.read(DIM_DATE),
        )
        append_snapshot(self.store, FACT_MEDIAFILE_ACTIVITY, snapshot, days)

    def _duplicates(self) -> None:
        stored = self.store[FACT_DUPLICATES]
        date_key = self._run_date_key()
        pairs = facts.load_fact_duplicates(
            stored.read_slices([date_key]),
            self.source[DUPLICATES],
            self.source[MEDIAFILES],
            self.store.read(DIM_USER),
            self.store.read(DIM_MEDIAFILE),
            date_key,
            stored.highest(),
        )
        metrics = [F.count_if("is_swapped").alias("swapped")]
        if swapped := stored.replace_slices(pairs, [date_key], metrics)["swapped"]:
            log.warning(
                "%d pairs with a repaired file hold the second file's key first.",
                swapped,
            )

    def _tagging_activity(self) -> None:
        stored = self.store[FACT_TAGGING_ACTIVITY]
        date_key = self._run_date_key()
        existing = stored.read_slices([date_key])
        bridge = _read_bridge_since(self.store, self.as_of)
        metrics = [
            F.lit(existing.count()).alias("deleted"),
            F.count_if(F.col("event_type") == TAG_ADDED).alias("tags_added"),
            F.count_if(F.col("event_type") == TAG_REMOVED).alias("tags_removed"),
        ]
        events = facts.load_fact_tagging_activity(
            existing, bridge, self.as_of, date_key, stored.highest()
        )
        stored.replace_slices(events, [date_key], metrics)

    def _pending_days(self, fact: Table) -> DaySpan:
        last_date_key = self.store[fact].highest("date_key")
        return pending_dates(
            last_date_key, self.store.read(DIM_DATE), self.as_of, self.epoch
        )

    def _run_date_key(self) -> int:
        return get_date_key(self.store.read(DIM_DATE), self.as_of)
