"""Reports on a stored warehouse. They aggregate on surrogate keys before resolving natural keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.logic import first_true_name
from shutterhouse.functions.times import explode_periods, utc_day
from shutterhouse.operators.calendar import (
    DaySpan,
    get_date_keys,
    with_full_date,
    with_adjacent_dates,
)
from shutterhouse.operators.ranking import top_n_per_group
from shutterhouse.operators.snapshots import (
    build_daily_series,
    explode_deltas,
    compute_running_totals,
)
from shutterhouse.operators.versions import compute_membership_deltas, is_valid_on
from shutterhouse.plans.warehouse import views
from shutterhouse.plans.warehouse.dimensions import get_key_map
from shutterhouse.schemas.operational import (
    MEDIAFILES,
    PREFERENCE_FLAGS,
    TAG_LINKS,
    TAGS,
)
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import (
    DIM_ALBUM,
    DIM_DATE,
    DIM_TAG,
    DIM_USER,
    DIM_USER_PREFERENCES,
    FACT_ALBUM_STATS,
    FACT_DUPLICATES,
    FACT_MEDIAFILE_ACTIVITY,
    FACT_TAGGING_ACTIVITY,
    TAG_ADDED,
    TAG_BRIDGE,
)
from shutterhouse.sources.extracts import EXTRACT_DATE
from shutterhouse.sources.store import Store


def roll_up_activity(
    warehouse: Store, grains: Sequence[str] = ("day", "week", "month", "year")
) -> DataFrame:
    """Aggregate the daily user snapshot to each time grain.

    Uploads are additive. File counts are semi-additive, so they come from the period's last day.
    """
    fact = warehouse.read(FACT_MEDIAFILE_ACTIVITY)
    dim_date = warehouse.read(DIM_DATE)
    period_keys = ["grain", "period_start"]
    periods = explode_periods(F.col("full_date"), grains)
    daily_totals = fact.groupBy("date_key").agg(
        F.sum("num_files_uploaded_today").alias("uploads"),
        F.sum("total_files").alias("files"),
        F.sum("total_trashed_files").alias("trashed"),
    )
    period_totals = (
        with_full_date(daily_totals, dim_date)
        .select("*", periods)
        .groupBy(*period_keys)
        .agg(
            F.sum("uploads").alias("uploads"),
            F.max_by("files", "full_date").alias("closing_files"),
            F.max_by("trashed", "full_date").alias("closing_trashed"),
        )
    )
    active_users = (
        with_full_date(fact.filter("num_files_uploaded_today > 0"), dim_date)
        .select("user_key", periods)
        .groupBy(*period_keys)
        .agg(F.count_distinct("user_key").alias("active_users"))
    )
    return (
        period_totals.join(active_users, period_keys, "left")
        .fillna({"active_users": 0})
        .select(
            *period_keys, "uploads", "active_users", "closing_files", "closing_trashed"
        )
    )


def get_preferences_at_upload(warehouse: Store, mediafiles: DataFrame) -> DataFrame:
    """Join files to their owner's preferences as of the upload date; flag withdrawn AI consent."""
    has_current_consent = F.bool_or(F.col("is_current") & F.col("is_ai_allowed"))
    versions = warehouse.read(DIM_USER_PREFERENCES).withColumn(
        "allows_now", has_current_consent.over(Window.partitionBy("user_key"))
    )
    versions = views.resolve_keys(versions, warehouse).withColumnRenamed(
        "user_id", "owner_id"
    )
    files = mediafiles.select(
        F.col("id").alias("mediafile_id"),
        "user_id",
        utc_day("uploaded_datetime").alias("day"),
    )
    join_condition = (F.col("user_id") == F.col("owner_id")) & is_valid_on(F.col("day"))
    return files.join(versions, join_condition, "left").selectExpr(
        "mediafile_id",
        "user_id",
        "start_date AS version_start",
        *PREFERENCE_FLAGS,
        "coalesce(is_ai_allowed AND NOT allows_now, false) AS consent_withdrawn",
    )


def compute_preference_adoption(warehouse: Store, date_range: DaySpan) -> DataFrame:
    """Count users with preferences, users with each flag on, and AI opt-ins and opt-outs by day."""
    dark_theme = F.col("is_dark_theme").cast("int")
    ai_allowed = F.col("is_ai_allowed").cast("int")
    user_window = Window.partitionBy("user_key").orderBy("start_date", "id")
    versions = warehouse.read(DIM_USER_PREFERENCES).withColumn(
        "swing", F.coalesce(ai_allowed - F.lag(ai_allowed).over(user_window), F.lit(0))
    )
    increments = {"user_count": 1, "dark_users": dark_theme, "ai_users": ai_allowed}
    decrements = {name: -delta for name, delta in increments.items()}
    events = {"ai_opt_ins": F.col("swing") > 0, "ai_opt_outs": F.col("swing") < 0}
    deltas = versions.select(
        explode_deltas(
            (F.col("start_date"), increments | events), (F.col("end_date"), decrements)
        )
    )
    series = build_daily_series(
        deltas, date_range, daily=list(events), running=list(increments)
    )
    return series.select("full_date", *increments, *events)


def rank_tag_usage(
    warehouse: Store, dates: Sequence[date], top_n: int = 20
) -> DataFrame:
    """Return the `top_n` tag names by file count across all users, as of each of `dates`."""
    tags = get_key_map(warehouse.read(DIM_TAG), "tag", "name", "user_key")
    versions = warehouse.read(TAG_BRIDGE).join(tags, "tag_key")
    measure_keys = {"file_count": "mediafile_key", "user_count": "user_key"}
    deltas = union_all(
        compute_membership_deltas(versions, "name", member_key, measure)
        for measure, member_key in measure_keys.items()
    )
    tag_names = tags.select("name").distinct()
    totals = compute_running_totals(
        tag_names, deltas.fillna(0), "name", dates, list(measure_keys)
    )
    usage = totals.filter("file_count > 0")
    return top_n_per_group(usage, ["full_date"], [F.desc("file_count"), "name"], top_n)


def classify_tag_removals(
    warehouse: Store, histories: Mapping[Table, DataFrame]
) -> DataFrame:
    """Classify each closed bridge version by removal cause, using the extract for its end date."""
    link_keys = ["mediafile_id", "tag_id"]
    link_window = Window.partitionBy(*link_keys).orderBy(
        "start_date", F.asc_nulls_last("end_date")
    )
    closed = (
        views.read_tag_versions(warehouse)
        .withColumn("reopened_on", F.lead("start_date").over(link_window))
        .filter("NOT is_current")
    )
    lookups_by_cause = {
        "file_deleted": histories[MEDIAFILES].selectExpr(
            "id AS mediafile_id", EXTRACT_DATE
        ),
        "tag_deleted": histories[TAGS].selectExpr("id AS tag_id", EXTRACT_DATE),
        "untagged": histories[TAG_LINKS].select(*link_keys, EXTRACT_DATE),
    }
    for cause, lookup in lookups_by_cause.items():
        lookup = lookup.withColumnRenamed(EXTRACT_DATE, "end_date")
        closed = closed.join(
            lookup.withColumn(cause, F.lit(False)), lookup.columns, "left"
        )
    cause_conditions = {cause: F.col(cause).isNull() for cause in lookups_by_cause}
    return closed.select(
        *link_keys,
        "end_date",
        F.datediff("end_date", "start_date").alias("days_open"),
        first_true_name(cause_conditions | {"file_trashed": F.lit(True)}).alias(
            "cause"
        ),
        "reopened_on",
    )


def compute_duplicate_pair_trend(
    warehouse: Store, run_dates: Sequence[date]
) -> DataFrame:
    """Count each user's total, new and resolved duplicate pairs across consecutive runs."""
    fact = with_full_date(warehouse.read(FACT_DUPLICATES), warehouse.read(DIM_DATE))
    keys = ["user_key", "mediafile1_key", "mediafile2_key"]
    presence_flags = with_adjacent_dates(fact, "full_date", run_dates).select(
        *keys,
        explode_deltas(
            (F.col("full_date"), {"now": 1}), (F.col("next_date"), {"before": 1})
        ),
    )
    trend = (
        presence_flags.dropna(subset=["day"])
        .groupBy("day", *keys)
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy("day", "user_key")
        .agg(
            F.sum("now").alias("pair_count"),
            F.count_if(F.col("before") == 0).alias("new_pairs"),
            F.count_if(F.col("now") == 0).alias("resolved_pairs"),
        )
    )
    return views.resolve_keys(trend, warehouse).selectExpr(
        "day AS full_date", "user_id", "pair_count", "new_pairs", "resolved_pairs"
    )


def get_top_albums(warehouse: Store, as_of: date, top_n: int = 3) -> DataFrame:
    """Return each user's largest albums on `as_of`, with favourite share and weekly growth."""
    albums = get_key_map(warehouse.read(DIM_ALBUM), "album", "user_key", "name")
    stats = _read_fact_for_day(warehouse, FACT_ALBUM_STATS, as_of)
    nonempty = stats.filter("mediafile_count > 0").join(albums, "album_key")
    ranked = top_n_per_group(
        nonempty, ["user_key"], [F.desc("mediafile_count"), "album_id"], top_n
    )
    prior_week_stats = _read_fact_for_day(
        warehouse, FACT_ALBUM_STATS, as_of - timedelta(days=7)
    )
    prior_week_counts = prior_week_stats.selectExpr(
        "album_key", "mediafile_count AS earlier_count"
    )
    joined = ranked.join(prior_week_counts, "album_key", "left").drop("album_key")
    return views.resolve_keys(joined, warehouse).selectExpr(
        "user_id",
        "place",
        "album_id",
        "name",
        "mediafile_count",
        "favorites_count / mediafile_count AS favorite_share",
        "mediafile_count - earlier_count AS week_growth",
    )


def build_user_overview(warehouse: Store, as_of: date) -> DataFrame:
    """Return one row per user with their files, albums, tags added and preferences on `as_of`."""
    activity = _read_fact_for_day(warehouse, FACT_MEDIAFILE_ACTIVITY, as_of)
    album_counts = (
        get_key_map(
            warehouse.read(DIM_ALBUM).filter("NOT is_deleted"), "album", "user_key"
        )
        .join(
            _read_fact_for_day(warehouse, FACT_ALBUM_STATS, as_of), "album_key", "left"
        )
        .groupBy("user_key")
        .agg(
            F.count("*").alias("albums"),
            F.sum("mediafile_count").alias("album_entries"),
        )
    )
    bridge_lookup = warehouse.read(TAG_BRIDGE).selectExpr(
        "id AS bridge_tag_key", "tag_key"
    )
    tagging_counts = (
        _read_fact_for_day(warehouse, FACT_TAGGING_ACTIVITY, as_of)
        .filter(F.col("event_type") == TAG_ADDED)
        .join(bridge_lookup, "bridge_tag_key")
        .groupBy("tag_key")
        .agg(F.sum("event_count").alias("events"))
        .join(get_key_map(warehouse.read(DIM_TAG), "tag", "user_key"), "tag_key")
        .groupBy("user_key")
        .agg(F.sum("events").alias("tags_added"))
    )
    preferences = warehouse.read(DIM_USER_PREFERENCES).filter(is_valid_on(F.lit(as_of)))
    overview = warehouse.read(DIM_USER).selectExpr(
        "id AS user_key", "email", "display_name"
    )
    for df in (
        activity.select("user_key", "total_files", "total_trashed_files"),
        album_counts,
        tagging_counts,
        preferences.select("user_key", *PREFERENCE_FLAGS),
    ):
        overview = overview.join(df, "user_key", "left")
    return overview.drop("user_key").fillna(0)


def _read_fact_for_day(warehouse: Store, fact: Table, day: date) -> DataFrame:
    date_keys = get_date_keys(warehouse.read(DIM_DATE), DaySpan(day, day))
    return warehouse[fact].read_slices(date_keys.values()).drop("id", "date_key")
