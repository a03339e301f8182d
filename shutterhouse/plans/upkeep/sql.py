"""DuckDB reference queries for the maintenance jobs."""

from __future__ import annotations

from shutterhouse.plans.ingest.sql import PARSED_PREFERENCE_LINES
from shutterhouse.plans.sql import TRASH_DAY, UPLOAD_DAY, latest_extract_ctes

_LIBRARY_TABLES = ("mediafiles", "albums", "tags", "album_links", "tag_links")

PURGED_ROWS = f"""
WITH {latest_extract_ctes("users", *_LIBRARY_TABLES, "duplicates")},
old_files AS (SELECT id FROM mediafiles WHERE extract_date - {TRASH_DAY} > 30),
lost_albums AS (SELECT id FROM albums WHERE user_id NOT IN (SELECT id FROM users)),
lost_tags AS (SELECT id FROM tags WHERE user_id NOT IN (SELECT id FROM users))
SELECT 'app_mediafiles' AS table_name, id, false AS cascaded FROM old_files
UNION ALL SELECT 'app_albums', id, false FROM lost_albums
UNION ALL SELECT 'app_tags', id, false FROM lost_tags
UNION ALL SELECT 'app_album_links', id, true FROM album_links
    WHERE mediafile_id IN (FROM old_files) OR album_id IN (FROM lost_albums)
UNION ALL SELECT 'app_tag_links', id, true FROM tag_links
    WHERE mediafile_id IN (FROM old_files) OR tag_id IN (FROM lost_tags)
UNION ALL SELECT 'app_duplicates', id, true FROM duplicates
    WHERE mediafile_1_id IN (FROM old_files) OR mediafile_2_id IN (FROM old_files)
"""

DORMANT_ACCOUNT_OUTCOMES = f"""
WITH {latest_extract_ctes("users", "mediafiles", "preferences", "albums", "tags")},
dormant AS (
    SELECT id, (SELECT count(*) FROM mediafiles WHERE user_id = users.id) AS files_owned
    FROM users
    WHERE id NOT IN (SELECT user_id FROM mediafiles WHERE {UPLOAD_DAY} >= extract_date - 60)
)
SELECT id AS user_id, CASE WHEN files_owned > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       files_owned,
       (SELECT count(*) FROM preferences WHERE user_id = dormant.id AND files_owned = 0)
           AS preferences_deleted,
       (SELECT count(*) FROM albums WHERE user_id = dormant.id AND files_owned = 0)
           AS albums_orphaned,
       (SELECT count(*) FROM tags WHERE user_id = dormant.id AND files_owned = 0) AS tags_orphaned
FROM dormant
"""

COMPLETE_PREFERENCES = f"""
WITH {latest_extract_ctes("users", "preferences")}, {PARSED_PREFERENCE_LINES},
offered AS (
    FROM preference_lines WHERE status IN ('ok', 'missing_value')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY user_email)
),
chosen AS (
    SELECT users.id AS user_id, is_dark_theme, is_ai_allowed, dark_theme, is_ai,
           CASE WHEN preferences.id IS NOT NULL THEN 'stored'
                WHEN line_no IS NOT NULL THEN 'feed' ELSE 'default' END AS origin
    FROM users LEFT JOIN preferences ON user_id = users.id LEFT JOIN offered ON user_email = email
)
SELECT user_id,
       CASE origin WHEN 'stored' THEN is_dark_theme WHEN 'feed' THEN dark_theme ELSE true END
           AS is_dark_theme,
       CASE origin WHEN 'stored' THEN is_ai_allowed WHEN 'feed' THEN is_ai ELSE false END
           AS is_ai_allowed,
       origin
FROM chosen
"""

# DuckDB lowercases character by character, so a dotted capital I and final sigma are mapped first.
MERGED_TAG_GROUPS = rf"""
WITH {latest_extract_ctes("tags", "tag_links")},
folded AS (
    SELECT id, user_id, name, lower(regexp_replace(
        replace(nfc_normalize(trim(name, e' \t\r\n')), chr(304), 'i' || chr(775)),
        '([\p{{Lu}}\p{{Ll}}])Σ(\PL|$)', '\1ς\2', 'g'
    )) AS folded_name
    FROM tags
)
SELECT min(folded.id) AS survivor_id, user_id, arg_min(name, folded.id) AS survivor_name,
       count(DISTINCT folded.id) AS tag_count, count(mediafile_id) AS links_before,
       count(DISTINCT mediafile_id) AS links_after
FROM folded LEFT JOIN tag_links ON tag_id = folded.id
GROUP BY user_id, folded_name HAVING tag_count > 1
"""

EXPORTED_NAME_LISTS = f"""
WITH {latest_extract_ctes(*_LIBRARY_TABLES)},
links AS (
    SELECT mediafile_id, 'album' AS kind, user_id AS owner_id, name
    FROM album_links LEFT JOIN albums ON albums.id = album_id
    UNION ALL
    SELECT mediafile_id, 'tag', user_id, name FROM tag_links LEFT JOIN tags ON tags.id = tag_id
),
judged AS (
    SELECT object_storage_url, kind, name,
           coalesce(owner_id = user_id AND name <> '' AND name NOT LIKE '%,%'
                    AND name NOT LIKE ' %' AND name NOT LIKE '% ', false) AS exportable
    FROM mediafiles LEFT JOIN links ON mediafile_id = id
)
SELECT object_storage_url,
       string_agg(DISTINCT name, ', ' ORDER BY name) FILTER (exportable AND kind = 'album')
           AS album_names,
       string_agg(DISTINCT name, ', ' ORDER BY name) FILTER (exportable AND kind = 'tag')
           AS tag_names,
       count(kind) FILTER (NOT exportable) AS links_skipped
FROM judged GROUP BY object_storage_url
"""
