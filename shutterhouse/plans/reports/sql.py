"""DuckDB SQL reference queries for the report jobs."""

from __future__ import annotations

from shutterhouse.plans.sql import (
    IS_LIVE,
    LATEST_DATE,
    UPLOAD_DAY,
    date_range_sql,
    latest_extract_ctes,
    runs_cte,
)
from shutterhouse.plans.warehouse.sql import (
    ACTIVITY_FACT,
    ALBUM_FACT,
    BRIDGE,
    BRIDGE_INPUTS,
    KNOWN_USERS,
    LOADED_ALBUMS,
    LOADED_FILES,
    PAIR_FACT,
    PREFERENCE_HISTORY,
    WAREHOUSE_CTES,
)

ACTIVITY_PER_PERIOD = f"""
WITH {runs_cte("users", "mediafiles")}, {KNOWN_USERS}, {ACTIVITY_FACT},
in_periods AS (
    SELECT *, full_date = max(full_date) OVER (PARTITION BY grain, period_start) AS closes
    FROM (
        SELECT *, date_trunc(grain, full_date)::DATE AS period_start
        FROM activity_fact, (VALUES ('day'), ('week'), ('month'), ('year')) grains(grain)
    )
)
SELECT grain, period_start, sum(num_files_uploaded_today)::BIGINT AS uploads,
       count(DISTINCT user_id) FILTER (num_files_uploaded_today > 0) AS active_users,
       (sum(total_files) FILTER (closes))::BIGINT AS closing_files,
       (sum(total_trashed_files) FILTER (closes))::BIGINT AS closing_trashed
FROM in_periods GROUP BY grain, period_start
"""

PREFERENCES_AT_UPLOAD = f"""
WITH {latest_extract_ctes("users", "preferences", "mediafiles")}, {KNOWN_USERS}, {PREFERENCE_HISTORY}
SELECT id AS mediafile_id, file.user_id, earlier.start_date AS version_start, earlier.is_dark_theme,
       earlier.is_ai_allowed,
       coalesce(earlier.is_ai_allowed AND NOT now.is_ai_allowed, false) AS consent_withdrawn
FROM mediafiles file
LEFT JOIN preference_history earlier
    ON earlier.user_id = file.user_id AND earlier.start_date <= {UPLOAD_DAY}
   AND {UPLOAD_DAY} < coalesce(earlier.end_date, DATE 'infinity')
LEFT JOIN preference_history now ON now.user_id = file.user_id AND now.is_current
"""

DAILY_PREFERENCE_ADOPTION = f"""
WITH {runs_cte("users", "preferences")}, {KNOWN_USERS}, {PREFERENCE_HISTORY},
versions AS (
    SELECT *, lag(is_ai_allowed) OVER (PARTITION BY user_id ORDER BY start_date) AS was_allowed
    FROM preference_history
)
SELECT full_date, count(user_id) AS user_count, count(*) FILTER (is_dark_theme) AS dark_users,
       count(*) FILTER (is_ai_allowed) AS ai_users,
       count(*) FILTER (start_date = full_date AND is_ai_allowed AND NOT was_allowed) AS ai_opt_ins,
       count(*) FILTER (start_date = full_date AND was_allowed AND NOT is_ai_allowed) AS ai_opt_outs
FROM (SELECT {date_range_sql("(SELECT min(extract_date) FROM runs)", LATEST_DATE)} AS full_date)
LEFT JOIN versions ON start_date <= full_date AND full_date < coalesce(end_date, DATE 'infinity')
GROUP BY full_date
"""

TOP_TAGS_PER_RUN = f"""
WITH {BRIDGE_INPUTS}, {BRIDGE},
usage AS (
    SELECT extract_date AS full_date, name, count(DISTINCT mediafile_id) AS file_count,
           count(DISTINCT user_id) AS user_count
    FROM runs
    JOIN bridge ON start_date <= extract_date AND extract_date < coalesce(end_date, DATE 'infinity')
    JOIN loaded_tags USING (tag_id)
    GROUP BY ALL
)
SELECT full_date,
       (row_number() OVER (PARTITION BY full_date ORDER BY file_count DESC, name))::INT AS place,
       name, file_count, user_count
FROM usage QUALIFY place <= 20
"""

TAG_REMOVAL_CAUSES = f"""
WITH {BRIDGE_INPUTS}, {BRIDGE}
SELECT mediafile_id, tag_id, end_date, (end_date - start_date)::INT AS days_open,
       CASE WHEN NOT EXISTS (
                FROM app_mediafiles WHERE id = mediafile_id AND extract_date = end_date
            ) THEN 'file_deleted'
            WHEN NOT EXISTS (FROM app_tags WHERE id = tag_id AND extract_date = end_date)
                THEN 'tag_deleted'
            WHEN NOT EXISTS (
                FROM app_tag_links
                WHERE mediafile_id = closed.mediafile_id AND tag_id = closed.tag_id
                  AND extract_date = end_date
            ) THEN 'untagged'
            ELSE 'file_trashed'
       END AS cause,
       (SELECT min(start_date) FROM bridge
        WHERE mediafile_id = closed.mediafile_id AND tag_id = closed.tag_id
          AND start_date > closed.start_date) AS reopened_on
FROM bridge closed WHERE NOT is_current
"""

PAIR_TREND = f"""
WITH {runs_cte("users", "mediafiles", "duplicates")}, {KNOWN_USERS}, {LOADED_FILES}, {PAIR_FACT},
carried AS (
    SELECT next_date AS full_date, user_id, mediafile_1_id, mediafile_2_id, true AS stood
    FROM pair_fact JOIN runs ON extract_date = full_date WHERE next_date IS NOT NULL
)
SELECT full_date, user_id, count(duplicate_pair_count) AS pair_count,
       count(*) - count(stood) AS new_pairs,
       count(*) - count(duplicate_pair_count) AS resolved_pairs
FROM pair_fact FULL JOIN carried USING (full_date, user_id, mediafile_1_id, mediafile_2_id)
GROUP BY ALL
"""

TOP_ALBUMS = f"""
WITH {runs_cte("users", "mediafiles", "albums", "album_links")}, {KNOWN_USERS}, {LOADED_ALBUMS},
{ALBUM_FACT}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY now.mediafile_count DESC, now.album_id))
           ::INT AS place,
       now.album_id, name, now.mediafile_count,
       now.favorites_count / now.mediafile_count AS favorite_share,
       now.mediafile_count - earlier.mediafile_count AS week_growth
FROM album_fact now
JOIN loaded_albums USING (album_id)
LEFT JOIN album_fact earlier
    ON earlier.album_id = now.album_id AND earlier.full_date = now.full_date - 7
WHERE now.full_date = {LATEST_DATE} AND now.mediafile_count > 0
QUALIFY place <= 3
"""

LIBRARY_PROFILES = f"""
WITH {latest_extract_ctes("users", "mediafiles", "albums", "tags", "album_links", "tag_links", "duplicates")},
files AS (
    SELECT user_id, is_favorite, uploaded_datetime, {IS_LIVE} AS live,
           id IN (SELECT mediafile_id FROM album_links UNION SELECT mediafile_id FROM tag_links)
               AS filed,
           id IN (SELECT unnest([mediafile_1_id, mediafile_2_id]) FROM duplicates) AS paired
    FROM mediafiles
)
SELECT users.id AS user_id, count(*) FILTER (live) AS live_files,
       count(*) FILTER (NOT live) AS trashed_files,
       count(*) FILTER (live AND is_favorite) AS favorite_files,
       count(*) FILTER (live AND NOT filed) AS unfiled_files,
       count(*) FILTER (live AND paired) AS duplicate_files,
       (SELECT count(*) FROM albums WHERE user_id = users.id) AS album_count,
       (SELECT count(*) FROM tags WHERE user_id = users.id) AS tag_count,
       max(uploaded_datetime) AS last_upload
FROM users LEFT JOIN files ON files.user_id = users.id
GROUP BY users.id
"""

TAG_ASSOCIATIONS = f"""
WITH {latest_extract_ctes("tag_links", "tags", "mediafiles")},
named AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS files
    FROM (
        SELECT DISTINCT mediafile_id, name
        FROM tag_links JOIN tags ON tags.id = tag_id JOIN mediafiles ON mediafiles.id = mediafile_id
        WHERE {IS_LIVE}
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS files_both, count(*) / a.files AS confidence,
       confidence * (SELECT count(DISTINCT mediafile_id) FROM named) / b.files AS lift
FROM named a JOIN named b USING (mediafile_id)
WHERE a.name <> b.name
GROUP BY a.name, b.name, a.files, b.files HAVING count(*) >= 3
"""

SIMILAR_ALBUMS = f"""
WITH {latest_extract_ctes("album_links", "albums")},
contents AS (
    SELECT album_id, user_id, mediafile_id, count(*) OVER (PARTITION BY album_id) AS files
    FROM album_links JOIN albums ON albums.id = album_id
)
SELECT a.album_id AS album_1_id, b.album_id AS album_2_id, count(*) AS shared_files,
       count(*) / (a.files + b.files - count(*)) AS jaccard, a.user_id = b.user_id AS same_owner
FROM contents a JOIN contents b USING (mediafile_id)
WHERE a.album_id < b.album_id
GROUP BY a.album_id, b.album_id, a.files, b.files, a.user_id, b.user_id
HAVING shared_files >= 2 AND jaccard >= 0.5
"""

UPLOAD_SESSIONS = f"""
WITH {latest_extract_ctes("mediafiles")},
paused AS (
    SELECT *, epoch_us(uploaded_datetime) - lag(epoch_us(uploaded_datetime))
        OVER (PARTITION BY user_id ORDER BY uploaded_datetime, id) > 30 * 60 * 1000000 AS starts
    FROM mediafiles
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY uploaded_datetime, id)
        AS session_no
    FROM paused
)
SELECT user_id, min(uploaded_datetime) AS session_start, max(uploaded_datetime) AS session_end,
       count(*) AS file_count, count(*) FILTER (is_favorite) AS favorite_count,
       first(id ORDER BY is_favorite DESC, uploaded_datetime, id) AS cover_mediafile_id
FROM numbered GROUP BY user_id, session_no
"""

_DAILY_UPLOADS = f"""{latest_extract_ctes("mediafiles")},
daily AS (SELECT user_id, {UPLOAD_DAY} AS day, count(*) AS uploads FROM mediafiles GROUP BY ALL)"""

UPLOAD_SPIKES = f"""
WITH {_DAILY_UPLOADS}
SELECT now.user_id, now.day AS full_date, now.uploads,
       coalesce(sum(earlier.uploads), 0)::BIGINT AS prior_uploads,
       count(earlier.day) AS prior_active_days
FROM daily now
LEFT JOIN daily earlier
    ON earlier.user_id = now.user_id AND earlier.day BETWEEN now.day - 28 AND now.day - 1
GROUP BY now.user_id, now.day, now.uploads
HAVING now.uploads >= 10 AND now.uploads > prior_uploads
"""

COHORT_RETENTION = f"""
WITH files AS (
    SELECT user_id, date_trunc('month', {UPLOAD_DAY})::DATE AS month
    FROM app_mediafiles QUALIFY extract_date = max(extract_date) OVER (PARTITION BY id)
),
cohorts AS (
    SELECT user_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM files GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM files JOIN cohorts USING (user_id)
GROUP BY cohort_month, month, cohort_size
"""

ROLLING_UPLOADERS = f"""
WITH {_DAILY_UPLOADS}
SELECT full_date, count(DISTINCT user_id) FILTER (day = full_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > full_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM (SELECT {date_range_sql("DATE '2020-01-02'", LATEST_DATE)} AS full_date)
LEFT JOIN daily ON day BETWEEN full_date - 27 AND full_date
GROUP BY full_date
"""

MONTHLY_USERS = f"""
WITH {WAREHOUSE_CTES},
months AS (
    SELECT user_id, date_trunc('month', full_date)::DATE AS month_start,
           max(full_date) AS closing_day, sum(num_files_uploaded_today)::BIGINT AS uploads,
           arg_max(total_files, full_date) AS closing_files
    FROM activity_fact GROUP BY ALL
),
albums AS (
    SELECT user_id, full_date AS closing_day, count(*) AS n, sum(mediafile_count)::BIGINT AS entries
    FROM album_fact JOIN loaded_albums USING (album_id) GROUP BY ALL
),
tagging AS (
    SELECT user_id, date_trunc('month', full_date)::DATE AS month_start,
           count(*) FILTER (event_type = 'Tag added') AS added,
           count(*) FILTER (event_type = 'Tag removed') AS removed
    FROM tagging_fact JOIN loaded_tags USING (tag_id) GROUP BY ALL
),
pairs AS (
    SELECT user_id, date_trunc('month', full_date)::DATE AS month_start,
           count(DISTINCT (mediafile_1_id, mediafile_2_id)) AS n
    FROM pair_fact GROUP BY ALL
)
SELECT months.user_id, month_start, uploads, closing_files,
       coalesce(albums.n, 0) AS closing_albums, coalesce(entries, 0) AS closing_album_entries,
       coalesce(added, 0) AS tags_added, coalesce(removed, 0) AS tags_removed,
       coalesce(pairs.n, 0) AS duplicate_pairs, is_dark_theme, is_ai_allowed
FROM months
LEFT JOIN albums USING (user_id, closing_day)
LEFT JOIN tagging USING (user_id, month_start)
LEFT JOIN pairs USING (user_id, month_start)
LEFT JOIN preference_history version ON version.user_id = months.user_id
    AND start_date <= closing_day AND coalesce(end_date, DATE 'infinity') > closing_day
"""
