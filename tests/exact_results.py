"""Parity test cases for every job that has a reference SQL query."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shutterhouse.plans.duplicates import jobs as duplicates
from shutterhouse.plans.duplicates import sql as duplicates_sql
from shutterhouse.plans.history import jobs as history
from shutterhouse.plans.history import sql as history_sql
from shutterhouse.plans.ingest import jobs as ingest
from shutterhouse.plans.ingest import sql as ingest_sql
from shutterhouse.plans.quality import jobs as quality
from shutterhouse.plans.quality import sql as quality_sql
from shutterhouse.plans.reports import jobs as reports
from shutterhouse.plans.reports import sql as reports_sql
from shutterhouse.plans.upkeep import jobs as upkeep
from shutterhouse.plans.upkeep import sql as upkeep_sql
from shutterhouse.plans.warehouse import jobs as warehouse
from shutterhouse.plans.warehouse import sql as warehouse_sql


class SqlParityCase(NamedTuple):
    """A job, its reference SQL, and the surrogate key column that the SQL omits, if any."""

    job: Callable[[SparkSession, str], DataFrame]
    sql: str
    open_key: str | None = None


SQL_PARITY_CASES = [
    SqlParityCase(ingest.read_text_feeds, ingest_sql.TEXT_FEED_RECORDS),
    SqlParityCase(ingest.read_preference_feed, ingest_sql.PREFERENCE_LINE_STATUSES),
    SqlParityCase(ingest.validate_mediafile_feed, ingest_sql.FILE_ROW_ERRORS),
    SqlParityCase(ingest.parse_name_lists, ingest_sql.NAMES_PER_URL),
    SqlParityCase(ingest.ingest_users, ingest_sql.USERS_AFTER_IMPORT, "id"),
    SqlParityCase(ingest.ingest_mediafiles, ingest_sql.FILES_AFTER_IMPORT, "id"),
    SqlParityCase(ingest.ingest_albums, ingest_sql.ALBUMS_AFTER_IMPORT, "id"),
    SqlParityCase(ingest.ingest_tags, ingest_sql.TAGS_AFTER_IMPORT, "id"),
    SqlParityCase(ingest.ingest_album_links, ingest_sql.INSERTED_ALBUM_LINKS),
    SqlParityCase(ingest.ingest_tag_links, ingest_sql.INSERTED_TAG_LINKS),
    SqlParityCase(ingest.ingest_duplicate_pairs, ingest_sql.PAIRS_AFTER_IMPORT, "id"),
    SqlParityCase(
        ingest.ingest_user_preferences, ingest_sql.PREFERENCES_AFTER_IMPORT, "id"
    ),
    SqlParityCase(ingest.ingest_deliveries_with_restart, ingest_sql.ROWS_PER_DELIVERY),
    SqlParityCase(
        ingest.ingest_deliveries_with_retry, ingest_sql.ROWS_PER_DELIVERY_WITH_RETRY
    ),
    SqlParityCase(warehouse.stage_operational_extracts, warehouse_sql.STAGED_EXTRACTS),
    SqlParityCase(warehouse.load_dim_user, warehouse_sql.USER_DIMENSION, "user_key"),
    SqlParityCase(warehouse.load_dim_date, warehouse_sql.DATE_DIMENSION, "date_key"),
    SqlParityCase(
        warehouse.load_dim_mediafile, warehouse_sql.FILE_DIMENSION, "mediafile_key"
    ),
    SqlParityCase(warehouse.load_dim_album, warehouse_sql.ALBUM_DIMENSION, "album_key"),
    SqlParityCase(warehouse.load_dim_tag, warehouse_sql.TAG_DIMENSION, "tag_key"),
    SqlParityCase(
        warehouse.load_dim_user_preferences, warehouse_sql.PREFERENCE_VERSIONS
    ),
    SqlParityCase(warehouse.load_tag_bridge, warehouse_sql.TAG_VERSIONS),
    SqlParityCase(warehouse.load_fact_album_stats, warehouse_sql.DAILY_ALBUM_STATS),
    SqlParityCase(
        warehouse.load_fact_mediafile_activity, warehouse_sql.DAILY_USER_ACTIVITY
    ),
    SqlParityCase(warehouse.load_fact_duplicates, warehouse_sql.PAIRS_PER_RUN),
    SqlParityCase(warehouse.load_fact_tagging_activity, warehouse_sql.TAGGING_EVENTS),
    SqlParityCase(warehouse.load_warehouse, warehouse_sql.LOAD_METRICS),
    SqlParityCase(warehouse.resume_warehouse_load, warehouse_sql.FACT_CONTROL_TOTALS),
    SqlParityCase(
        warehouse.rerun_tagging_day, warehouse_sql.TAGGING_EVENTS_AFTER_RERUN
    ),
    SqlParityCase(
        warehouse.restate_mediafile_activity, warehouse_sql.RESTATED_ACTIVITY
    ),
    SqlParityCase(warehouse.restate_album_stats, warehouse_sql.RESTATED_ALBUM_STATS),
    SqlParityCase(warehouse.repair_high_water_gaps, warehouse_sql.SKIPPED_ROWS),
    SqlParityCase(warehouse.reconcile_dimensions, warehouse_sql.DIMENSION_DRIFT),
    SqlParityCase(warehouse.audit_warehouse, warehouse_sql.CLEAN_LOAD_AUDIT),
    SqlParityCase(
        warehouse.snapshot_discontinuities, warehouse_sql.UNEXPLAINED_FILE_CHANGES
    ),
    SqlParityCase(warehouse.anonymize_departed_users, warehouse_sql.ANONYMIZED_USERS),
    SqlParityCase(history.upsert_mediafile_state, history_sql.LAST_FILE_STATES),
    SqlParityCase(history.version_mediafile_state, history_sql.FILE_STATE_VERSIONS),
    SqlParityCase(
        history.version_album_membership, history_sql.ALBUM_MEMBERSHIP_VERSIONS
    ),
    SqlParityCase(history.assign_surrogate_keys, history_sql.TAG_LINK_KEYS),
    SqlParityCase(history.backfill_tag_snapshot, history_sql.DAILY_TAG_STATS),
    SqlParityCase(history.diff_extracts, history_sql.CHANGE_LOG),
    SqlParityCase(history.track_mediafile_lifecycle, history_sql.FILE_MILESTONES),
    SqlParityCase(quality.check_not_null, quality_sql.MISSING_VALUE_COUNTS),
    SqlParityCase(quality.check_unique, quality_sql.KEY_COLLISIONS),
    SqlParityCase(quality.check_rules, quality_sql.RULE_VIOLATIONS),
    SqlParityCase(quality.check_foreign_keys, quality_sql.ORPHANS),
    SqlParityCase(quality.unmatched_feed_references, quality_sql.UNKNOWN_URLS),
    SqlParityCase(quality.ignored_feed_updates, quality_sql.FEED_MISMATCHES),
    SqlParityCase(quality.audit_operational_tables, quality_sql.EXTRACT_AUDIT),
    SqlParityCase(upkeep.purge_trash_cascade, upkeep_sql.PURGED_ROWS),
    SqlParityCase(upkeep.delete_users_restricted, upkeep_sql.DORMANT_ACCOUNT_OUTCOMES),
    SqlParityCase(upkeep.apply_defaults, upkeep_sql.COMPLETE_PREFERENCES),
    SqlParityCase(upkeep.merge_tag_variants, upkeep_sql.MERGED_TAG_GROUPS),
    SqlParityCase(upkeep.export_name_lists, upkeep_sql.EXPORTED_NAME_LISTS),
    SqlParityCase(reports.activity_calendar_rollup, reports_sql.ACTIVITY_PER_PERIOD),
    SqlParityCase(reports.monthly_user_mart, reports_sql.MONTHLY_USERS),
    SqlParityCase(reports.preferences_at_upload, reports_sql.PREFERENCES_AT_UPLOAD),
    SqlParityCase(
        reports.preference_adoption_daily, reports_sql.DAILY_PREFERENCE_ADOPTION
    ),
    SqlParityCase(reports.tag_usage_as_of, reports_sql.TOP_TAGS_PER_RUN),
    SqlParityCase(reports.tag_removal_causes, reports_sql.TAG_REMOVAL_CAUSES),
    SqlParityCase(reports.duplicate_pair_trend, reports_sql.PAIR_TREND),
    SqlParityCase(reports.top_albums_per_user, reports_sql.TOP_ALBUMS),
    SqlParityCase(reports.user_library_profile, reports_sql.LIBRARY_PROFILES),
    SqlParityCase(reports.tag_cooccurrence, reports_sql.TAG_ASSOCIATIONS),
    SqlParityCase(reports.album_overlap, reports_sql.SIMILAR_ALBUMS),
    SqlParityCase(reports.upload_sessions, reports_sql.UPLOAD_SESSIONS),
    SqlParityCase(reports.upload_spikes, reports_sql.UPLOAD_SPIKES),
    SqlParityCase(reports.upload_cohort_retention, reports_sql.COHORT_RETENTION),
    SqlParityCase(reports.rolling_active_uploaders, reports_sql.ROLLING_UPLOADERS),
    SqlParityCase(duplicates.duplicate_groups, duplicates_sql.DUPLICATE_GROUPS),
    SqlParityCase(duplicates.duplicate_cleanup_plan, duplicates_sql.CLEANUP_PLAN),
    SqlParityCase(
        duplicates.duplicate_distance_to_original, duplicates_sql.HOPS_FROM_ORIGINAL
    ),
    SqlParityCase(duplicates.duplicate_group_history, duplicates_sql.GROUP_HISTORY),
]
