"""DuckDB SQL reference queries for the data quality jobs."""

from __future__ import annotations

from shutterhouse.plans.ingest.sql import CONVERTED_FILE_ROWS
from shutterhouse.plans.sql import (
    ALL_SOURCES,
    LATEST_DATE,
    UPLOAD_DAY,
    latest_extract_ctes,
)

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, delivery_date, count(*) AS rows_checked,
       count(*) - count({value or column}) AS rows_missing
FROM {table} GROUP BY delivery_date"""
    for table, column, value in [
        ("feed_mediafiles", "user_name", None),
        ("feed_mediafiles", "user_email", None),
        ("feed_mediafiles", "object_storage_url", None),
        ("feed_mediafiles", "is_favorite", None),
        ("feed_mediafiles", "uploaded_datetime", "nullif(uploaded_datetime, '')"),
        ("feed_albums_tags", "object_storage_url", None),
        ("feed_duplicates", "object_storage_url_1", None),
        ("feed_duplicates", "object_storage_url_2", None),
    ]
)

KEY_COLLISIONS = """
SELECT * FROM (
    SELECT 'user_email' AS rule_name, user_email AS key_1, '' AS key_2,
           count(DISTINCT user_name) AS occurrences
    FROM feed_mediafiles GROUP BY ALL
    UNION ALL
    SELECT 'file_url', object_storage_url, '', count(*) FROM feed_mediafiles GROUP BY ALL
    UNION ALL
    SELECT 'duplicate_pair', least(object_storage_url_1, object_storage_url_2),
           greatest(object_storage_url_1, object_storage_url_2), count(*)
    FROM feed_duplicates
    WHERE object_storage_url_1 IS NOT NULL AND object_storage_url_2 IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'dim_user_email', email, '', count(*)
    FROM (SELECT arg_max(email, extract_date) AS email FROM app_users GROUP BY id) GROUP BY ALL
)
WHERE key_1 IS NOT NULL AND occurrences > 1
"""

RULE_VIOLATIONS = f"""
SELECT 'pair_of_two_files' AS rule_name, delivery_date AS batch_date,
       object_storage_url_1 AS object_storage_url, NULL::BIGINT AS mediafile_id
FROM feed_duplicates WHERE object_storage_url_1 = object_storage_url_2
UNION ALL
SELECT 'trash_not_before_upload', extract_date, object_storage_url, id
FROM app_mediafiles WHERE trashed_datetime < uploaded_datetime
UNION ALL
SELECT 'upload_not_in_future', extract_date, object_storage_url, id
FROM app_mediafiles WHERE {UPLOAD_DAY} > extract_date
"""

ORPHANS = " UNION ALL ".join(
    f"""
SELECT extract_date, '{child}' AS child_table, '{column}' AS child_column, id AS child_id,
       {column} AS missing_id
FROM {child} child
WHERE NOT EXISTS (FROM {parent} WHERE id = child.{column} AND extract_date = child.extract_date)"""
    for child, column, parent in [
        ("app_mediafiles", "user_id", "app_users"),
        ("app_albums", "user_id", "app_users"),
        ("app_tags", "user_id", "app_users"),
        ("app_album_links", "mediafile_id", "app_mediafiles"),
        ("app_album_links", "album_id", "app_albums"),
        ("app_tag_links", "mediafile_id", "app_mediafiles"),
        ("app_tag_links", "tag_id", "app_tags"),
        ("app_duplicates", "mediafile_1_id", "app_mediafiles"),
        ("app_duplicates", "mediafile_2_id", "app_mediafiles"),
        ("app_preferences", "user_id", "app_users"),
    ]
)

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT 'app_{t}', count(*) FROM {t}" for t in ALL_SOURCES
)

# The source enforces all single-table constraints, so only foreign key checks can fail.
EXTRACT_AUDIT = f"""
WITH {latest_extract_ctes(*ALL_SOURCES)}, orphans AS ({ORPHANS})
SELECT table_name, kind, rows_checked, (
    SELECT count(DISTINCT child_id) FROM orphans
    WHERE child_table = table_name AND kind = 'reference' AND extract_date = {LATEST_DATE}
) AS rows_failing
FROM ({_TABLE_SIZES}) sizes(table_name, rows_checked),
     (VALUES ('not_null'), ('unique'), ('rule'), ('reference')) kinds(kind)
"""

FEED_MISMATCHES = f"""
WITH {latest_extract_ctes("users", "mediafiles")}, {CONVERTED_FILE_ROWS}
SELECT line_no, delivery_date, file.id AS mediafile_id, concat_ws(',',
    if(fed.user_email IS DISTINCT FROM email, 'user_email', NULL),
    if(fed.is_favorite <> file.is_favorite, 'is_favorite', NULL),
    if(fed.trashed_datetime IS DISTINCT FROM file.trashed_datetime, 'trashed_datetime', NULL),
    if(fed.uploaded_datetime <> file.uploaded_datetime, 'uploaded_datetime', NULL)
) AS differing_columns
FROM valid_rows fed
JOIN mediafiles file USING (object_storage_url)
LEFT JOIN users ON users.id = user_id
WHERE differing_columns <> ''
"""

UNKNOWN_URLS = f"""
WITH {latest_extract_ctes("mediafiles")}, {CONVERTED_FILE_ROWS},
urls(feed, object_storage_url, delivery_date) AS (
    SELECT 'feed_albums_tags', object_storage_url, delivery_date FROM feed_albums_tags
    UNION ALL SELECT 'feed_duplicates', object_storage_url_1, delivery_date FROM feed_duplicates
    UNION ALL SELECT 'feed_duplicates', object_storage_url_2, delivery_date FROM feed_duplicates
    UNION ALL SELECT 'known', object_storage_url, NULL FROM mediafiles
    UNION ALL SELECT 'known', object_storage_url, NULL FROM valid_rows
),
spellings AS (
    SELECT *, translate(
        trim(object_storage_url, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS folded
    FROM urls WHERE object_storage_url IS NOT NULL
),
known AS (FROM spellings WHERE feed = 'known')
SELECT feed, object_storage_url, count(*) AS mentions, min(delivery_date) AS first_delivery,
       folded IN (SELECT folded FROM known) AS near_match
FROM spellings ANTI JOIN known USING (object_storage_url)
GROUP BY feed, object_storage_url, folded
"""
