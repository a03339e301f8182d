"""Expected results of the warehouse jobs in DuckDB SQL. Surrogate keys are arbitrary and omitted."""

from __future__ import annotations

from shutterhouse.plans.sql import (
    ALL_SOURCES,
    COUNT_LIVE,
    COUNT_PRESENT,
    COUNT_TRASHED,
    COUNT_UPLOADED,
    LATEST_DATE,
    TRASH_DAY,
    UPLOAD_DAY,
    date_range_sql,
    latest_extract_ctes,
    membership_versions_sql,
    runs_cte,
)

BRIDGE_SOURCES = ("users", "mediafiles", "tags", "tag_links")

KNOWN_USERS = """
known_users AS (
    SELECT id AS user_id, min(extract_date) AS known_since,
           arg_max(email, extract_date) AS email,
           arg_max(display_name, extract_date) AS display_name
    FROM app_users GROUP BY id
)"""

CALENDAR = f"""
calendar AS (
    SELECT full_date, min(extract_date) AS added_on
    FROM (
        SELECT extract_date,
               {date_range_sql("DATE '2020-01-01'", "extract_date + INTERVAL 5 YEAR")} AS full_date
        FROM runs
    )
    GROUP BY full_date
)"""

LOADED_FILES = """
loaded_files AS (
    SELECT id AS mediafile_id, uploaded_datetime, extract_date AS loaded_on
    FROM app_mediafiles file
    WHERE id > (
        SELECT coalesce(max(id), 0) FROM app_mediafiles WHERE extract_date < file.extract_date
    )
)"""


def _loaded_collections_cte(kind: str) -> str:
    return f"""
owned_{kind}s AS (
    SELECT * FROM app_{kind}s JOIN known_users USING (user_id) WHERE known_since <= extract_date
),
loaded_{kind}s AS (
    SELECT id AS {kind}_id, user_id, name, extract_date AS loaded_on,
           (SELECT min(run.extract_date) FROM runs run
            WHERE run.extract_date > owned.extract_date AND NOT EXISTS (
                FROM app_{kind}s WHERE id = owned.id AND extract_date = run.extract_date
            )) AS deleted_on
    FROM owned_{kind}s owned
    WHERE id > (
        SELECT coalesce(max(id), 0) FROM owned_{kind}s WHERE extract_date < owned.extract_date
    )
)"""


LOADED_ALBUMS = _loaded_collections_cte("album")
LOADED_TAGS = _loaded_collections_cte("tag")

PREFERENCE_HISTORY = """
preference_history AS (
    SELECT user_id, extract_date AS start_date,
           lead(extract_date) OVER (PARTITION BY user_id ORDER BY extract_date) AS end_date,
           end_date IS NULL AS is_current, id AS user_preferences_id, is_dark_theme, is_ai_allowed
    FROM (
        SELECT * FROM app_preferences JOIN known_users USING (user_id)
        WHERE known_since <= extract_date
        QUALIFY (is_dark_theme, is_ai_allowed) IS DISTINCT FROM
            lag((is_dark_theme, is_ai_allowed)) OVER (PARTITION BY user_id ORDER BY extract_date)
    )
)"""


def _bridge_cte(run_date: str) -> str:
    return f"""
active_links AS (
    SELECT link.*
    FROM app_tag_links link
    JOIN app_mediafiles file
        ON file.id = link.mediafile_id AND file.extract_date = link.extract_date
    JOIN loaded_files USING (mediafile_id)
    JOIN loaded_tags USING (tag_id)
    WHERE greatest(loaded_files.loaded_on, loaded_tags.loaded_on) <= link.extract_date
      AND (trashed_datetime IS NULL OR {TRASH_DAY} > {run_date})
),
bridge AS ({membership_versions_sql("active_links", "mediafile_id, tag_id")})"""


BRIDGE = _bridge_cte("link.extract_date")
BRIDGE_INPUTS = (
    f"{runs_cte(*BRIDGE_SOURCES)}, {KNOWN_USERS}, {LOADED_FILES}, {LOADED_TAGS}"
)

TAGGING_FACT = """
tagging_fact AS (
    SELECT start_date AS full_date, mediafile_id, tag_id, 'Tag added' AS event_type,
           start_date AS version_start, 1::BIGINT AS event_count
    FROM bridge
    UNION ALL
    SELECT end_date, mediafile_id, tag_id, 'Tag removed', start_date, 1
    FROM bridge WHERE NOT is_current
)"""


def _loaded_days_cte(members_cte: str) -> str:
    """Build a subquery of the dates each run with members loads since the previous such run."""
    return f"""(
        SELECT extract_date, {date_range_sql("first_day", "extract_date")} AS full_date
        FROM (
            SELECT extract_date, greatest(
                lag(extract_date) OVER (ORDER BY extract_date) + 1, DATE '2020-01-02'
            ) AS first_day
            FROM (SELECT DISTINCT extract_date FROM {members_cte})
        )
    )"""


ACTIVITY_COUNTS = f"""{COUNT_UPLOADED} AS num_files_uploaded_today, {COUNT_LIVE} AS total_files,
    {COUNT_TRASHED} AS total_trashed_files"""

ACTIVITY_FACT = f"""
users_of_run AS (
    SELECT extract_date, user_id FROM runs JOIN known_users ON known_since <= extract_date
),
activity_fact AS (
    SELECT extract_date, user_id, full_date, {ACTIVITY_COUNTS}
    FROM users_of_run
    JOIN {_loaded_days_cte("users_of_run")} USING (extract_date)
    LEFT JOIN app_mediafiles USING (extract_date, user_id)
    GROUP BY extract_date, user_id, full_date
)"""

_ALBUM_COUNTS = f"""{COUNT_PRESENT} AS mediafile_count,
    count(*) FILTER (is_favorite AND {UPLOAD_DAY} <= full_date) AS favorites_count,
    {COUNT_TRASHED} AS trashed_count"""

ALBUM_FACT = f"""
albums_of_run AS (
    SELECT extract_date, album_id FROM runs
    JOIN loaded_albums ON loaded_on <= extract_date AND coalesce(extract_date < deleted_on, true)
),
album_fact AS (
    SELECT extract_date, album_id, full_date, {_ALBUM_COUNTS}
    FROM albums_of_run
    JOIN {_loaded_days_cte("albums_of_run")} USING (extract_date)
    LEFT JOIN app_album_links USING (extract_date, album_id)
    LEFT JOIN (SELECT id AS mediafile_id, * FROM app_mediafiles) USING (extract_date, mediafile_id)
    GROUP BY extract_date, album_id, full_date
)"""

PAIR_FACT = """
pair_fact AS (
    SELECT pair.extract_date AS full_date, mediafile_1_id, mediafile_2_id, user_id,
           1::BIGINT AS duplicate_pair_count
    FROM app_duplicates pair
    JOIN app_mediafiles file ON file.id = mediafile_1_id AND file.extract_date = pair.extract_date
    JOIN known_users USING (user_id)
    JOIN loaded_files a ON a.mediafile_id = mediafile_1_id
    JOIN loaded_files b ON b.mediafile_id = mediafile_2_id
    WHERE greatest(known_since, a.loaded_on, b.loaded_on) <= pair.extract_date
)"""

WAREHOUSE_CTES = f"""{runs_cte(*ALL_SOURCES)}, {KNOWN_USERS}, {CALENDAR}, {LOADED_FILES},
{LOADED_ALBUMS}, {LOADED_TAGS}, {PREFERENCE_HISTORY}, {BRIDGE}, {ALBUM_FACT}, {ACTIVITY_FACT},
{PAIR_FACT}, {TAGGING_FACT},
table_names(table_name) AS (
    VALUES ('dim_user'), ('dim_date'), ('dim_mediafile'), ('dim_album'), ('dim_tag'),
           ('dim_user_preferences'), ('bridge_tags_mediafiles'), ('fact_album_stats'),
           ('fact_mediafile_activity'), ('fact_duplicate_mediafiles'), ('fact_tagging_activity')
),
insertions(table_name, run_date) AS (
    SELECT 'dim_user', known_since FROM known_users
    UNION ALL SELECT 'dim_date', added_on FROM calendar
    UNION ALL SELECT 'dim_mediafile', loaded_on FROM loaded_files
    UNION ALL SELECT 'dim_album', loaded_on FROM loaded_albums
    UNION ALL SELECT 'dim_tag', loaded_on FROM loaded_tags
    UNION ALL SELECT 'dim_user_preferences', start_date FROM preference_history
    UNION ALL SELECT 'bridge_tags_mediafiles', start_date FROM bridge
    UNION ALL SELECT 'fact_album_stats', extract_date FROM album_fact
    UNION ALL SELECT 'fact_mediafile_activity', extract_date FROM activity_fact
    UNION ALL SELECT 'fact_duplicate_mediafiles', full_date FROM pair_fact
    UNION ALL SELECT 'fact_tagging_activity', full_date FROM tagging_fact
)"""

STAGED_EXTRACTS = " UNION ALL ".join(f"""
SELECT 'app_{table}' AS table_name, extract_date, count(*) AS row_count, min(id) AS min_id,
       max(id) AS max_id
FROM app_{table} GROUP BY extract_date""" for table in ALL_SOURCES)

USER_DIMENSION = f"""
WITH {KNOWN_USERS}
SELECT user_id, email, display_name, count(*) OVER (PARTITION BY email) > 1 AS email_clash
FROM known_users
"""

DATE_DIMENSION = f"""
WITH {runs_cte("users")}, {CALENDAR}
SELECT full_date, day(full_date) AS day, isodow(full_date) AS day_of_week,
       dayname(full_date) AS day_name, month(full_date) AS month,
       monthname(full_date) AS month_name, year(full_date) AS year, added_on
FROM calendar
"""

FILE_DIMENSION = f"WITH {LOADED_FILES} SELECT * FROM loaded_files"

ALBUM_DIMENSION = f"""
WITH {runs_cte("users", "albums")}, {KNOWN_USERS}, {LOADED_ALBUMS}
SELECT *, deleted_on IS NOT NULL AS is_deleted FROM loaded_albums
"""

TAG_DIMENSION = f"""
WITH {runs_cte("users", "tags")}, {KNOWN_USERS}, {LOADED_TAGS}
SELECT *, deleted_on IS NOT NULL AS is_deleted FROM loaded_tags
"""

PREFERENCE_VERSIONS = (
    f"WITH {KNOWN_USERS}, {PREFERENCE_HISTORY} SELECT * FROM preference_history"
)

TAG_VERSIONS = f"WITH {BRIDGE_INPUTS}, {BRIDGE} SELECT * FROM bridge"

DAILY_ALBUM_STATS = f"""
WITH {runs_cte("users", "mediafiles", "albums", "album_links")}, {KNOWN_USERS}, {LOADED_ALBUMS},
{ALBUM_FACT}
SELECT * EXCLUDE (extract_date) FROM album_fact
"""

DAILY_USER_ACTIVITY = f"""
WITH {runs_cte("users", "mediafiles")}, {KNOWN_USERS}, {ACTIVITY_FACT}
SELECT * EXCLUDE (extract_date) FROM activity_fact
"""

PAIRS_PER_RUN = (
    f"WITH {KNOWN_USERS}, {LOADED_FILES}, {PAIR_FACT} SELECT * FROM pair_fact"
)

TAGGING_EVENTS = (
    f"WITH {BRIDGE_INPUTS}, {BRIDGE}, {TAGGING_FACT} SELECT * FROM tagging_fact"
)

_RERUN_DATE = "(SELECT max(previous_date) FROM runs)"

TAGGING_EVENTS_AFTER_RERUN = f"""
WITH {BRIDGE_INPUTS}, {_bridge_cte(f"least(link.extract_date, {_RERUN_DATE})")}
SELECT least(start_date, {_RERUN_DATE}) AS full_date, mediafile_id, tag_id,
       'Tag added' AS event_type, least(start_date, {_RERUN_DATE}) AS version_start
FROM bridge
WHERE {_RERUN_DATE} IS NOT NULL AND (is_current OR start_date < {_RERUN_DATE})
UNION ALL
SELECT least(end_date, {_RERUN_DATE}), mediafile_id, tag_id, 'Tag removed', start_date
FROM bridge WHERE NOT is_current
"""

LOAD_METRICS = f"""
WITH {WAREHOUSE_CTES},
alterations(table_name, run_date) AS (
    (SELECT 'dim_user', extract_date FROM app_users
     QUALIFY (email, display_name)
         <> lag((email, display_name)) OVER (PARTITION BY id ORDER BY extract_date))
    UNION ALL SELECT 'dim_album', deleted_on FROM loaded_albums
    UNION ALL SELECT 'dim_tag', deleted_on FROM loaded_tags
    UNION ALL SELECT 'dim_user_preferences', end_date FROM preference_history
    UNION ALL SELECT 'bridge_tags_mediafiles', end_date FROM bridge
),
inserted AS (SELECT *, count(*) AS n FROM insertions GROUP BY ALL),
altered AS (SELECT *, count(*) AS n FROM alterations GROUP BY ALL)
SELECT run_date, table_name, coalesce(inserted.n, 0) AS rows_inserted,
       coalesce(altered.n, 0) AS rows_changed,
       (sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY run_date))::BIGINT AS rows_after
FROM (SELECT extract_date AS run_date, table_name FROM runs, table_names)
LEFT JOIN inserted USING (run_date, table_name)
LEFT JOIN altered USING (run_date, table_name)
"""

FACT_CONTROL_TOTALS = f"""
WITH {WAREHOUSE_CTES},
measures(table_name, full_date, measure) AS (
    SELECT 'fact_album_stats', full_date, mediafile_count FROM album_fact
    UNION ALL SELECT 'fact_mediafile_activity', full_date, total_files FROM activity_fact
    UNION ALL SELECT 'fact_duplicate_mediafiles', full_date, duplicate_pair_count FROM pair_fact
    UNION ALL SELECT 'fact_tagging_activity', full_date, event_count FROM tagging_fact
)
SELECT table_name, full_date, count(*) AS row_count, sum(measure)::BIGINT AS measure_total
FROM measures GROUP BY ALL
"""

FACT_ROWS = f"""
WITH {WAREHOUSE_CTES}
SELECT 'fact_album_stats' AS table_name, full_date, album_id AS source_id, 0 AS other_id,
       extract_date AS loaded_on
FROM album_fact
UNION ALL SELECT 'fact_mediafile_activity', full_date, user_id, 0, extract_date FROM activity_fact
UNION ALL
SELECT 'fact_duplicate_mediafiles', full_date, mediafile_1_id, mediafile_2_id, full_date
FROM pair_fact
UNION ALL
SELECT 'fact_tagging_activity', full_date, mediafile_id, tag_id, full_date FROM tagging_fact
"""

CLEAN_LOAD_AUDIT = f"""
WITH {WAREHOUSE_CTES}
SELECT table_name, kind,
       (SELECT count(*) FROM insertions WHERE table_name = checked.table_name) AS rows_checked,
       CASE WHEN table_name = 'dim_user' AND kind = 'unique' THEN (
                SELECT count(*)
                FROM (FROM known_users QUALIFY count(*) OVER (PARTITION BY email) > 1)
            )
            WHEN table_name = 'dim_date' AND kind = 'rule' THEN (
                SELECT count(*) FROM calendar WHERE year(full_date) > 2100
            )
            ELSE 0
       END AS rows_failing
FROM table_names checked, (VALUES ('not_null'), ('unique'), ('rule'), ('reference')) kinds(kind)
"""

RESTATED_ACTIVITY = f"""
WITH {latest_extract_ctes("users", "mediafiles")}, {KNOWN_USERS}, {ACTIVITY_FACT},
recounted AS (
    SELECT user_id, full_date, {ACTIVITY_COUNTS}
    FROM (
        SELECT user_id, {date_range_sql("DATE '2020-02-01'", LATEST_DATE)} AS full_date
        FROM known_users
    )
    LEFT JOIN mediafiles USING (user_id)
    GROUP BY user_id, full_date
)
SELECT user_id, full_date,
       CASE WHEN frozen.total_files IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       recounted.num_files_uploaded_today, recounted.total_files, recounted.total_trashed_files,
       frozen.total_files AS previous_total_files
FROM recounted LEFT JOIN activity_fact frozen USING (user_id, full_date)
WHERE recounted.num_files_uploaded_today IS DISTINCT FROM frozen.num_files_uploaded_today
   OR recounted.total_files <> frozen.total_files
   OR recounted.total_trashed_files <> frozen.total_trashed_files
"""

RESTATED_ALBUM_STATS = f"""
WITH {latest_extract_ctes("users", "mediafiles", "albums", "album_links")}, {KNOWN_USERS}, {LOADED_ALBUMS},
{ALBUM_FACT},
recounted AS (
    SELECT album_id, full_date, {_ALBUM_COUNTS}
    FROM (
        SELECT album_id, {date_range_sql("DATE '2020-02-01'", LATEST_DATE)} AS full_date
        FROM loaded_albums WHERE deleted_on IS NULL
    )
    LEFT JOIN album_links USING (album_id)
    LEFT JOIN mediafiles ON mediafiles.id = mediafile_id
    GROUP BY album_id, full_date
)
SELECT album_id, full_date,
       CASE WHEN frozen.mediafile_count IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       recounted.mediafile_count, recounted.favorites_count, recounted.trashed_count,
       frozen.mediafile_count AS previous_mediafile_count
FROM recounted LEFT JOIN album_fact frozen USING (album_id, full_date)
WHERE recounted.mediafile_count IS DISTINCT FROM frozen.mediafile_count
   OR recounted.favorites_count <> frozen.favorites_count
   OR recounted.trashed_count <> frozen.trashed_count
"""

_SOURCE_AND_DIMENSION_CTES = f"""{latest_extract_ctes("users", "mediafiles", "albums", "tags")}, {KNOWN_USERS},
{LOADED_FILES}, {LOADED_ALBUMS}, {LOADED_TAGS},
in_source(dimension, source_id, name, owner_id) AS (
    SELECT 'dim_user', id, NULL, NULL FROM users
    UNION ALL SELECT 'dim_mediafile', id, NULL, NULL FROM mediafiles
    UNION ALL SELECT 'dim_album', id, name, user_id FROM albums
    UNION ALL SELECT 'dim_tag', id, name, user_id FROM tags
),
in_warehouse(dimension, source_id, name, is_deleted) AS (
    SELECT 'dim_user', user_id, NULL, NULL FROM known_users
    UNION ALL SELECT 'dim_mediafile', mediafile_id, NULL, NULL FROM loaded_files
    UNION ALL SELECT 'dim_album', album_id, name, deleted_on IS NOT NULL FROM loaded_albums
    UNION ALL SELECT 'dim_tag', tag_id, name, deleted_on IS NOT NULL FROM loaded_tags
)"""

SKIPPED_ROWS = f"""
WITH {_SOURCE_AND_DIMENSION_CTES},
sightings(dimension, source_id, first_seen) AS (
    SELECT 'dim_mediafile', id, min(extract_date) FROM app_mediafiles GROUP BY id
    UNION ALL SELECT 'dim_album', id, min(extract_date) FROM app_albums GROUP BY id
    UNION ALL SELECT 'dim_tag', id, min(extract_date) FROM app_tags GROUP BY id
)
SELECT dimension, source_id, first_seen,
       owner_id IS NULL OR owner_id IN (SELECT id FROM app_users) AS inserted
FROM in_source
JOIN sightings USING (dimension, source_id)
ANTI JOIN in_warehouse USING (dimension, source_id)
"""

DIMENSION_DRIFT = f"""
WITH {_SOURCE_AND_DIMENSION_CTES}
SELECT dimension, source_id, 'not_loaded' AS issue, NULL::TEXT AS stored_name,
       NULL::TEXT AS source_name
FROM in_source ANTI JOIN in_warehouse USING (dimension, source_id)
UNION ALL
SELECT dimension, source_id, 'gone_from_source', NULL, NULL
FROM in_warehouse ANTI JOIN in_source USING (dimension, source_id)
WHERE dimension IN ('dim_user', 'dim_mediafile')
UNION ALL
SELECT dimension, source_id, 'wrongly_deleted', NULL, NULL
FROM in_warehouse JOIN in_source USING (dimension, source_id) WHERE is_deleted
UNION ALL
SELECT dimension, source_id, 'stale_name', in_warehouse.name, in_source.name
FROM in_warehouse JOIN in_source USING (dimension, source_id)
WHERE in_warehouse.name <> in_source.name
"""

UNEXPLAINED_FILE_CHANGES = f"""
WITH {runs_cte("users", "mediafiles")}, {KNOWN_USERS}, {ACTIVITY_FACT}
SELECT now.user_id, now.full_date,
       earlier.total_files + earlier.total_trashed_files AS files_before,
       now.num_files_uploaded_today AS uploads,
       now.total_files + now.total_trashed_files AS files_after,
       files_after - files_before - uploads AS unexplained
FROM activity_fact now
JOIN activity_fact earlier
    ON earlier.user_id = now.user_id AND earlier.full_date = now.full_date - 1
WHERE unexplained <> 0
"""

ANONYMIZED_USERS = f"""
WITH {latest_extract_ctes("users")}
SELECT id AS user_id, email, display_name FROM users
UNION
SELECT id, 'departed-' || id || '@users.invalid', 'Departed user'
FROM app_users ANTI JOIN users USING (id)
"""
