"""End-to-end ingestion of feeds into a store's operational tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.frames import run_concurrently, create_local_df
from shutterhouse.operators.calendar import ONE_DAY
from shutterhouse.operators.changes import INSERTED
from shutterhouse.plans.ingest import merges, validation, waiting
from shutterhouse.plans.steps import run_steps
from shutterhouse.schemas.collections import COLLECTIONS, Collection
from shutterhouse.schemas.feeds import (
    LIST_FEED,
    MEDIAFILE_FEED,
    PAIR_FEED,
    PREFERENCE_FEED,
)
from shutterhouse.schemas.logs import DELIVERY_LOG
from shutterhouse.schemas.operational import (
    DUPLICATES,
    MEDIAFILES,
    OPERATIONAL_TABLES,
    PREFERENCES,
    USERS,
)
from shutterhouse.schemas.table import Table
from shutterhouse.sources.csv_feeds import (
    Delivery,
    locate_feeds,
    read_feed_lines,
    read_text_feed,
    drop_headers,
)
from shutterhouse.sources.extracts import distinct_dates
from shutterhouse.sources.quarantine import ValidationResult, quarantine_rows
from shutterhouse.sources.store import Store
from shutterhouse.workspace import materialize, scratch_space

_FEED_VALIDATORS = {
    MEDIAFILE_FEED: validation.screen_mediafile_feed,
    LIST_FEED: validation.screen_list_feed,
    PAIR_FEED: validation.screen_pair_feed,
    PREFERENCE_FEED: validation.screen_preference_feed,
}


def run_ingest(
    spark: SparkSession,
    delivery: Delivery,
    target_dir: str,
    load_time: datetime,
    *,
    strict: bool = False,
) -> DataFrame:
    """Merge any of the four CSV feeds into the operational tables in `target_dir`.

    Only the target tables of the given feeds are written, and missing ones are created. Invalid
    rows go to the `quarantine` table in the same directory; with `strict`, the first one fails the
    job before any table is changed. The job is idempotent, including its quarantine writes.
    Returns the before, inserted and after row counts for each table.
    """
    paths = locate_feeds(spark, delivery)
    store = Store(spark, target_dir)
    with scratch_space(spark):
        readers = [
            partial(_read_and_validate, spark, feed, path)
            for feed, path in paths.items()
        ]
        results = dict(zip(paths, run_concurrently(spark, readers)))
        valid = {feed: result.accepted for feed, result in results.items()}
        rejected = [result.rejected for result in results.values()]
        totals = merge_feeds(store, valid, rejected, load_time, strict=strict)
    return totals.selectExpr(
        "table_name",
        "rows_after - rows_inserted AS rows_before",
        "rows_inserted",
        "rows_after",
    )


def run_deliveries(
    store: Store,
    feeds: Mapping[Table, DataFrame],
    *,
    retry_days: int = 0,
    stop_at: tuple[date, Table] | None = None,
) -> DataFrame:
    """Ingest each delivery date as a separate batch, oldest first, and return the delivery log.

    Completed deliveries are skipped, and an interrupted one resumes with the tables it has not
    written. The load time is midnight at the end of the delivery day. `stop_at` stops the job in
    the given delivery after the given table is written.

    List, pair and preference rows that reference an unknown file or user are dropped. With
    `retry_days`, they are instead saved to a pending table, retried with each delivery for that
    many days, and quarantined if still unmatched.
    """
    spark = store.spark
    date_col = F.col("delivery_date")
    completed_runs = {commit.run for commit in store[DELIVERY_LOG].history()}
    delivery_dates = distinct_dates(feeds.values(), "delivery_date")
    feeds = {**feeds, PREFERENCE_FEED: drop_headers(feeds[PREFERENCE_FEED])}
    for day in delivery_dates:
        run_store = store.for_run(f"delivery {day}")
        if run_store.run in completed_runs:
            continue
        stop_after = stop_at[1] if stop_at and stop_at[0] == day else None
        load_time = datetime.combine(day + ONE_DAY, time.min)
        with scratch_space(spark):
            batch = {feed: df.filter(date_col == day) for feed, df in feeds.items()}
            valid, rejected = validate_feeds(spark, batch)
            if retry_days:
                cutoff_date = day - retry_days * ONE_DAY
                valid, expired = waiting.with_pending_rows(
                    run_store, valid, day, cutoff_date
                )
                rejected += expired
            totals = merge_feeds(
                run_store, valid, rejected, load_time, stop_after=stop_after
            )
            if retry_days:
                waiting.save_unmatched_rows(run_store, valid)
        run_store[DELIVERY_LOG].append(totals.withColumn("delivery_date", F.lit(day)))
    return store.read(DELIVERY_LOG)


def validate_feeds(
    spark: SparkSession, feeds: Mapping[Table, DataFrame]
) -> tuple[dict[Table, DataFrame], list[DataFrame]]:
    """Validate headerless feeds concurrently and return each feed's valid and rejected rows."""
    validators = [partial(_FEED_VALIDATORS[feed], df) for feed, df in feeds.items()]
    results = dict(zip(feeds, run_concurrently(spark, validators)))
    valid = {feed: result.accepted for feed, result in results.items()}
    return valid, [result.rejected for result in results.values()]


def merge_feeds(
    store: Store,
    valid: Mapping[Table, DataFrame],
    rejected: Sequence[DataFrame],
    load_time: datetime,
    *,
    strict: bool = False,
    stop_after: Table | None = None,
) -> DataFrame:
    """Quarantine rejected rows and append new ones; return inserted and total counts per table."""
    if MEDIAFILE_FEED in valid:
        conflicts = merges.find_name_conflicts(store.read(USERS), valid[MEDIAFILE_FEED])
        rejected = [*rejected, merges.conflicts_to_quarantine_rows(conflicts)]
    quarantine_rows(store, rejected, strict)

    counts = _FeedImporter(
        store, valid, merges.get_stored_id_watermarks(store), load_time
    ).run(stop_after)
    totals = [
        (
            table.name,
            counts.get(table, Counter())[INSERTED],
            store[table].last_commit().rows,
        )
        for table in OPERATIONAL_TABLES
    ]
    schema = "table_name string, rows_inserted bigint, rows_after bigint"
    return create_local_df(store.spark, totals, schema).coalesce(1)


def _read_and_validate(spark: SparkSession, feed: Table, path: str) -> ValidationResult:
    if feed is PREFERENCE_FEED:
        return validation.screen_preference_feed(
            drop_headers(read_feed_lines(spark, path))
        )
    if feed is MEDIAFILE_FEED:
        parsed = read_text_feed(spark, path, feed, validation.convert_mediafile_feed)
        validated = validation.split_by_validation_error(parsed.accepted)
    else:
        parsed = read_text_feed(spark, path, feed)
        validated = _FEED_VALIDATORS[feed](parsed.accepted)
    return ValidationResult(
        validated.accepted, validated.rejected.union(parsed.rejected)
    )


@dataclass(frozen=True)
class _FeedImporter:
    """Appends validated feeds to the stored tables. Each step sees the writes of earlier steps."""

    store: Store
    valid: Mapping[Table, DataFrame]
    floors: Mapping[Table, int]
    load_time: datetime

    def run(self, stop_after: Table | None) -> dict[Table, Counter[str]]:
        counts, dependent_steps = {}, {}
        if MEDIAFILE_FEED in self.valid:
            parent_steps = {USERS: self._add_users, MEDIAFILES: self._add_mediafiles}
            counts = run_steps(self.store, parent_steps, stop_after)
        if PREFERENCE_FEED in self.valid:
            dependent_steps[PREFERENCES] = self._add_preferences
        if PAIR_FEED in self.valid:
            dependent_steps[DUPLICATES] = self._add_pairs
        if LIST_FEED in self.valid:
            # Four steps need the lists joined to the largest table, so materialize the join once.
            entries = merges.resolve_list_names(
                self.valid[LIST_FEED], self.store.read(MEDIAFILES)
            )
            entries = materialize(
                entries.select("kind", "user_id", "name", "mediafile_id"), "listed"
            )
            for collection in COLLECTIONS:
                dependent_steps[collection.table] = partial(
                    self._add_collections, collection, entries
                )
                dependent_steps[collection.links] = partial(
                    self._add_links, collection, entries
                )
        return counts | run_steps(self.store, dependent_steps, stop_after)

    def _append(
        self, table: Table, merge_fn: Callable[..., DataFrame], *inputs: object
    ) -> None:
        self.store[table].append(
            merge_fn(self.store.read(table), *inputs, self.floors[table])
        )

    def _add_users(self) -> None:
        self._append(USERS, merges.ingest_users, self.valid[MEDIAFILE_FEED])

    def _add_mediafiles(self) -> None:
        """Append new files. Existing files are prefiltered, so a small delivery only scans them."""
        valid = self.valid[MEDIAFILE_FEED]
        users = self.store.read(USERS)
        urls = valid.select(merges.URL).distinct()
        existing_files = merges.join_on_url(
            self.store.read(MEDIAFILES), urls, how="left_semi"
        )
        files = merges.ingest_mediafiles(
            existing_files, valid, users, self.floors[MEDIAFILES]
        )
        self.store[MEDIAFILES].append(files)

    def _add_preferences(self) -> None:
        users = self.store.read(USERS)
        self._append(
            PREFERENCES,
            merges.ingest_user_preferences,
            self.valid[PREFERENCE_FEED],
            users,
        )

    def _add_pairs(self) -> None:
        files = self.store.read(MEDIAFILES)
        self._append(
            DUPLICATES, merges.ingest_duplicate_pairs, self.valid[PAIR_FEED], files
        )

    def _add_collections(self, collection: Collection, entries: DataFrame) -> None:
        merge_fn = partial(merges.ingest_collections, collection)
        self._append(collection.table, merge_fn, entries, self.load_time)

    def _add_links(self, collection: Collection, entries: DataFrame) -> None:
        table = collection.links
        file_ids = entries.select("mediafile_id").distinct()
        links = self.store.read(table).join(file_ids, "mediafile_id", "left_semi")
        collection_df = self.store.read(collection.table)
        watermark = self.floors[table]
        self.store[table].append(
            merges.ingest_links(collection, links, entries, collection_df, watermark)
        )
