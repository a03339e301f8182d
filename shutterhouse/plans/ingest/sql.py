"""DuckDB SQL equivalents of the ingestion jobs. New ids are unspecified, so `id` is omitted."""

from __future__ import annotations

from shutterhouse.plans.sql import ALL_SOURCES, latest_extract_ctes


def _parse_boolean_sql(expr: str) -> str:
    normalized = f"translate(trim({expr}, ' '), 'AEFLNORSTUY', 'aeflnorstuy')"
    return f"""CASE
        WHEN {normalized} IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
        WHEN {normalized} IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN false
    END"""


def _parse_timestamp_sql(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    pattern = (
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        r"(Z|[+-](0\d|1[0-5])(:[0-5]\d)?)?)?"
    )
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
        THEN try_cast({trimmed} || CASE
            WHEN length({trimmed}) = 10 THEN ' 00:00:00Z'
            WHEN regexp_matches(substr({trimmed}, 20), '[Z+-]') THEN ''
            ELSE 'Z' END AS TIMESTAMPTZ)
    END"""


CONVERTED_FILE_ROWS = f"""
converted AS (
    SELECT line_no, user_name, user_email, object_storage_url, delivery_date,
           favorite AS is_favorite, trashed AS trashed_datetime, uploaded AS uploaded_datetime,
           CASE WHEN user_name IS NULL OR user_email IS NULL THEN 'missing_user'
                WHEN object_storage_url IS NULL THEN 'missing_url'
                WHEN raw.is_favorite IS NULL THEN 'missing_favorite'
                WHEN favorite IS NULL THEN 'bad_favorite'
                WHEN coalesce(raw.uploaded_datetime, '') = '' THEN 'missing_uploaded'
                WHEN uploaded IS NULL THEN 'bad_uploaded'
                WHEN raw.trashed_datetime <> '' AND trashed IS NULL THEN 'bad_trashed'
           END AS problem
    FROM (
        SELECT *, {_parse_boolean_sql("is_favorite")} AS favorite, {_parse_timestamp_sql("trashed_datetime")} AS trashed,
               {_parse_timestamp_sql("uploaded_datetime")} AS uploaded
        FROM feed_mediafiles
    ) raw
),
valid_rows AS (SELECT * FROM converted WHERE problem IS NULL),
first_of_url AS (
    SELECT * FROM valid_rows QUALIFY line_no = min(line_no) OVER (PARTITION BY object_storage_url)
)"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_RECORD_PATTERN = f"^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$"

PARSED_PREFERENCE_LINES = f"""
preference_fields AS (
    SELECT line_no, delivery_date, regexp_matches(raw_line, '{_RECORD_PATTERN}') AS well_formed,
           list_transform(
               [regexp_extract(raw_line, '{_RECORD_PATTERN}', 1), regexp_extract(raw_line, '{_RECORD_PATTERN}', 2),
                regexp_extract(raw_line, '{_RECORD_PATTERN}', 3)],
               lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                              ELSE nullif(f, '') END
           ) AS fields
    FROM feed_preferences
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
preference_lines AS (
    SELECT line_no, delivery_date, fields[1] AS user_email, {_parse_boolean_sql("fields[2]")} AS dark_theme,
           {_parse_boolean_sql("fields[3]")} AS is_ai,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN (fields[2] IS NOT NULL AND dark_theme IS NULL)
                  OR (fields[3] IS NOT NULL AND is_ai IS NULL) THEN 'bad_flag'
                WHEN user_email IS NULL OR dark_theme IS NULL OR is_ai IS NULL THEN 'missing_value'
                ELSE 'ok'
           END AS status
    FROM preference_fields
)"""

LIST_NAMES = """
list_names AS (
    SELECT object_storage_url, delivery_date, kind, trim(piece, ' ') AS name
    FROM (
        SELECT *, 'album' AS kind, unnest(split(album_names, ',')) AS piece FROM feed_albums_tags
        UNION ALL
        SELECT *, 'tag', unnest(split(tag_names, ',')) FROM feed_albums_tags
    )
    WHERE trim(piece, ' ') <> ''
)"""

TEXT_FEED_RECORDS = """
SELECT 'feed_mediafiles' AS feed, user_name AS field_1, user_email AS field_2,
       object_storage_url AS field_3, is_favorite AS field_4, trashed_datetime AS field_5,
       uploaded_datetime AS field_6
FROM feed_mediafiles
UNION ALL
SELECT 'feed_albums_tags', object_storage_url, album_names, tag_names, NULL, NULL, NULL
FROM feed_albums_tags
UNION ALL
SELECT 'feed_duplicates', object_storage_url_1, object_storage_url_2, NULL, NULL, NULL, NULL
FROM feed_duplicates
"""

PREFERENCE_LINE_STATUSES = f"""
WITH {PARSED_PREFERENCE_LINES}
SELECT line_no, user_email, dark_theme, is_ai, status FROM preference_lines
"""

FILE_ROW_ERRORS = f"""
WITH {CONVERTED_FILE_ROWS}
SELECT line_no, is_favorite, trashed_datetime, uploaded_datetime, problem FROM converted
"""

NAMES_PER_URL = f"""
WITH {LIST_NAMES}
SELECT object_storage_url, kind, name FROM list_names WHERE object_storage_url IS NOT NULL
"""

USERS_AFTER_IMPORT = f"""
WITH {latest_extract_ctes("users")}, {CONVERTED_FILE_ROWS}
SELECT email, display_name, false AS is_new, false AS name_conflict FROM users
UNION ALL
SELECT user_email, arg_min(user_name, line_no), true, count(DISTINCT user_name) > 1
FROM valid_rows
WHERE user_email NOT IN (SELECT email FROM users)
GROUP BY user_email
"""

FILES_AFTER_IMPORT = f"""
WITH {latest_extract_ctes("users", "mediafiles")}, {CONVERTED_FILE_ROWS}
SELECT object_storage_url, email AS owner_email, is_favorite, trashed_datetime, uploaded_datetime,
       false AS is_new
FROM mediafiles LEFT JOIN users ON users.id = mediafiles.user_id
UNION ALL
SELECT object_storage_url, user_email, is_favorite, trashed_datetime, uploaded_datetime, true
FROM first_of_url ANTI JOIN mediafiles USING (object_storage_url)
"""


def _resolved_names_cte(kind: str) -> str:
    return f"""{LIST_NAMES},
listed AS (
    SELECT DISTINCT id AS mediafile_id, user_id, name
    FROM list_names JOIN mediafiles USING (object_storage_url)
    WHERE kind = '{kind}'
)"""


def _collections_after_import_sql(kind: str) -> str:
    return f"""
WITH {latest_extract_ctes("mediafiles", f"{kind}s")}, {_resolved_names_cte(kind)}
SELECT user_id, name, created_datetime, updated_datetime, viewed_datetime, false AS is_new
FROM {kind}s
UNION ALL
SELECT DISTINCT user_id, name, TIMESTAMPTZ '2020-03-04 00:00:00+00' AS loaded, loaded, loaded, true
FROM listed ANTI JOIN {kind}s USING (user_id, name)
"""


def _inserted_links_sql(kind: str) -> str:
    return f"""
WITH {latest_extract_ctes("mediafiles", f"{kind}s", f"{kind}_links")}, {_resolved_names_cte(kind)}
SELECT mediafile_id, name AS {kind}_name, user_id, stored.id AS stored_{kind}_id
FROM listed LEFT JOIN {kind}s stored USING (user_id, name)
WHERE NOT EXISTS (
    FROM {kind}_links link
    WHERE link.mediafile_id = listed.mediafile_id AND link.{kind}_id = stored.id
)
"""


ALBUMS_AFTER_IMPORT = _collections_after_import_sql("album")
TAGS_AFTER_IMPORT = _collections_after_import_sql("tag")
INSERTED_ALBUM_LINKS = _inserted_links_sql("album")
INSERTED_TAG_LINKS = _inserted_links_sql("tag")

PAIRS_AFTER_IMPORT = f"""
WITH {latest_extract_ctes("mediafiles", "duplicates")},
reported AS (
    SELECT DISTINCT least(a.id, b.id) AS mediafile_1_id, greatest(a.id, b.id) AS mediafile_2_id
    FROM feed_duplicates
    JOIN mediafiles a ON a.object_storage_url = object_storage_url_1
    JOIN mediafiles b ON b.object_storage_url = object_storage_url_2
    WHERE a.id <> b.id
)
SELECT mediafile_1_id, mediafile_2_id, false AS is_new FROM duplicates
UNION ALL
SELECT *, true FROM reported ANTI JOIN duplicates USING (mediafile_1_id, mediafile_2_id)
"""

PREFERENCES_AFTER_IMPORT = f"""
WITH {latest_extract_ctes("users", "preferences")}, {PARSED_PREFERENCE_LINES}
SELECT user_id, is_dark_theme, is_ai_allowed, false AS is_new FROM preferences
UNION ALL
SELECT id, arg_min(dark_theme, line_no), arg_min(is_ai, line_no), true
FROM preference_lines JOIN users ON email = user_email
WHERE status = 'ok' AND id NOT IN (SELECT user_id FROM preferences)
GROUP BY id
"""


def import_totals_cte(batch_expr: str, retry_days: int = 0) -> str:
    """Build the `totals` CTE, which counts the rows inserted per batch and table.

    `batch_expr` is a SQL expression that assigns a feed row to a batch. New ids are unspecified,
    so users are keyed by email and files by URL, with `since` holding the batch that created them.
    A list, pair or preference row counts if it arrived at most `retry_days` before that batch.
    """

    def build_collection_sql(kind: str) -> str:
        return f"""
    UNION ALL
    SELECT 'app_{kind}s', min(batch) FROM listed
    WHERE kind = '{kind}'
      AND NOT EXISTS (FROM {kind}s WHERE user_id = owner_id AND name = listed.name)
    GROUP BY owner_id, new_owner, name
    UNION ALL
    SELECT 'app_{kind}_links', min(batch) FROM listed
    WHERE kind = '{kind}' AND NOT EXISTS (
        FROM {kind}_links JOIN {kind}s stored ON stored.id = {kind}_id
        WHERE mediafile_id = file_id AND user_id = owner_id AND stored.name = listed.name
    )
    GROUP BY object_storage_url, name"""

    feeds = ("mediafiles", "albums_tags", "duplicates", "preferences")
    dates_sql = " UNION ".join(
        [*(f"SELECT delivery_date FROM feed_{f}" for f in feeds), "SELECT NULL"]
    )
    batches_sql = f"SELECT DISTINCT {batch_expr} AS batch FROM ({dates_sql}) WHERE batch IS NOT NULL"
    counts_sql = " UNION ALL ".join(
        f"SELECT 'app_{t}', count(*) FROM {t}" for t in ALL_SOURCES
    )
    return f"""{latest_extract_ctes(*ALL_SOURCES)}, {CONVERTED_FILE_ROWS}, {PARSED_PREFERENCE_LINES},
{LIST_NAMES},
all_users AS (
    SELECT email, id AS owner_id, NULL AS new_owner, DATE '-infinity' AS since FROM users
    UNION ALL
    SELECT user_email, NULL, user_email, min({batch_expr}) FROM valid_rows
    WHERE user_email NOT IN (SELECT email FROM users) GROUP BY user_email
),
all_files AS (
    SELECT object_storage_url, id AS file_id, user_id AS owner_id, NULL AS new_owner,
           DATE '-infinity' AS since
    FROM mediafiles
    UNION ALL
    (SELECT object_storage_url, NULL, owner_id, new_owner, {batch_expr} AS batch
     FROM valid_rows JOIN all_users ON email = user_email
     ANTI JOIN mediafiles USING (object_storage_url)
     QUALIFY row_number() OVER (PARTITION BY object_storage_url ORDER BY batch, line_no) = 1)
),
listed AS (
    SELECT *, greatest({batch_expr}, since) AS batch
    FROM list_names JOIN all_files USING (object_storage_url)
    WHERE since <= {batch_expr} + {retry_days}
),
added(table_name, batch) AS (
    SELECT 'app_users', since FROM all_users WHERE owner_id IS NULL
    UNION ALL SELECT 'app_mediafiles', since FROM all_files WHERE file_id IS NULL
    {build_collection_sql("album")} {build_collection_sql("tag")}
    UNION ALL
    SELECT 'app_duplicates', min(greatest({batch_expr}, a.since, b.since)) FROM feed_duplicates
    JOIN all_files a ON a.object_storage_url = object_storage_url_1
    JOIN all_files b ON b.object_storage_url = object_storage_url_2
    WHERE object_storage_url_1 <> object_storage_url_2
      AND greatest(a.since, b.since) <= {batch_expr} + {retry_days}
      AND NOT EXISTS (
          FROM duplicates WHERE [mediafile_1_id, mediafile_2_id] = list_sort([a.file_id, b.file_id])
      )
    GROUP BY list_sort([object_storage_url_1, object_storage_url_2])
    UNION ALL
    SELECT 'app_preferences', min(greatest({batch_expr}, since))
    FROM preference_lines JOIN all_users ON email = user_email
    WHERE status = 'ok' AND since <= {batch_expr} + {retry_days}
      AND NOT EXISTS (FROM preferences WHERE user_id = owner_id)
    GROUP BY email
),
totals AS (
    SELECT batch, table_name, rows_before, coalesce(n, 0) AS rows_inserted,
           (rows_before + sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY batch))::BIGINT
               AS rows_after
    FROM (FROM ({batches_sql}), ({counts_sql}) stored(table_name, rows_before))
    LEFT JOIN (SELECT *, count(*) AS n FROM added GROUP BY ALL) USING (table_name, batch)
)"""


ROWS_PER_DELIVERY = f"""
WITH {import_totals_cte("delivery_date")}
SELECT batch AS delivery_date, table_name, rows_inserted, rows_after FROM totals
"""

ROWS_PER_DELIVERY_WITH_RETRY = f"""
WITH {import_totals_cte("delivery_date", retry_days=7)}
SELECT batch AS delivery_date, table_name, rows_inserted, rows_after FROM totals
"""
