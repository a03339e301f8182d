"""DuckDB reference queries for the history jobs."""

from __future__ import annotations

from shutterhouse.plans.sql import (
    ALL_SOURCES,
    COUNT_LIVE,
    COUNT_TRASHED,
    COUNT_UPLOADED,
    LATEST_DATE,
    TRASH_DAY,
    date_range_sql,
    latest_extract_ctes,
    membership_versions_sql,
    runs_cte,
)
from shutterhouse.schemas.operational import OPERATIONAL_TABLES
from shutterhouse.schemas.table import Table

_STATE_CHANGES = """
state_changes AS (
    FROM app_mediafiles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_date) = 1
         OR is_favorite <> lag(is_favorite) OVER (PARTITION BY id ORDER BY extract_date)
         OR trashed_datetime IS DISTINCT FROM
            lag(trashed_datetime) OVER (PARTITION BY id ORDER BY extract_date)
)"""

LAST_FILE_STATES = f"""
WITH {_STATE_CHANGES}
SELECT id AS mediafile_id, first(user_id ORDER BY extract_date) AS user_id,
       first(uploaded_datetime ORDER BY extract_date) AS uploaded_datetime,
       min(extract_date) AS first_seen, last(is_favorite ORDER BY extract_date) AS is_favorite,
       last(trashed_datetime ORDER BY extract_date) AS trashed_datetime,
       count(*) - 1 AS times_changed
FROM state_changes GROUP BY id
"""

FILE_STATE_VERSIONS = f"""
WITH {_STATE_CHANGES}
SELECT id AS mediafile_id, extract_date AS start_date,
       lead(extract_date) OVER (PARTITION BY id ORDER BY extract_date) AS end_date,
       end_date IS NULL AS is_current, is_favorite, trashed_datetime
FROM state_changes
"""

ALBUM_MEMBERSHIP_VERSIONS = f"""
WITH {runs_cte("album_links")} {membership_versions_sql("app_album_links", "mediafile_id, album_id")}
"""

TAG_LINK_KEYS = """
SELECT mediafile_id, tag_id,
       row_number() OVER (ORDER BY min(extract_date), mediafile_id, tag_id) AS surrogate_key,
       min(extract_date) AS assigned_on
FROM app_tag_links GROUP BY mediafile_id, tag_id
"""

FILE_MILESTONES = f"""
WITH {runs_cte("mediafiles", "album_links", "tag_links")},
reached AS (
    SELECT mediafile_id, min(extract_date) AS first_seen,
           min(extract_date) FILTER (is_favorite) AS favored_on,
           min(extract_date) FILTER (album_id IS NOT NULL) AS filed_on,
           min(extract_date) FILTER (tag_id IS NOT NULL) AS tagged_on,
           min(extract_date) FILTER ({TRASH_DAY} <= extract_date) AS trashed_on
    FROM (SELECT id AS mediafile_id, * FROM app_mediafiles)
    LEFT JOIN app_album_links USING (extract_date, mediafile_id)
    LEFT JOIN app_tag_links USING (extract_date, mediafile_id)
    GROUP BY mediafile_id
)
SELECT *, (
    SELECT min(run.extract_date) FROM runs run
    WHERE run.extract_date > first_seen AND NOT EXISTS (
        FROM app_mediafiles WHERE id = mediafile_id AND extract_date = run.extract_date
    )
) AS removed_on
FROM reached
"""

DAILY_TAG_STATS = f"""
WITH {latest_extract_ctes("tags", "tag_links", "mediafiles")}
SELECT tag_id, full_date, {COUNT_UPLOADED} AS files_uploaded_today, {COUNT_LIVE} AS live_files,
       {COUNT_TRASHED} AS trashed_files
FROM (SELECT id AS tag_id, {date_range_sql("DATE '2020-01-02'", LATEST_DATE)} AS full_date FROM tags)
LEFT JOIN tag_links USING (tag_id)
LEFT JOIN mediafiles ON mediafiles.id = mediafile_id
GROUP BY tag_id, full_date
"""


def _extract_diff_sql(table: Table) -> str:
    changed_columns_sql = ", ".join(
        f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
        for name in table.columns
    )
    return f"""
SELECT '{table.name}' AS table_name, day AS extract_date, id,
       CASE WHEN earlier.id IS NULL THEN 'insert' WHEN later.id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',', {changed_columns_sql}) END AS changed_columns
FROM (
    SELECT extract_date AS day, * FROM {table.name} JOIN runs USING (extract_date) WHERE run_no > 1
) later
FULL JOIN (
    SELECT next_date AS day, * FROM {table.name} JOIN runs USING (extract_date)
    WHERE next_date IS NOT NULL
) earlier USING (day, id)
WHERE concat_ws(',', {changed_columns_sql}) <> ''"""


CHANGE_LOG = f"""
WITH {runs_cte(*ALL_SOURCES)} {" UNION ALL ".join(map(_extract_diff_sql, OPERATIONAL_TABLES))}
"""
