"""DuckDB reference queries for the duplicate-group jobs."""

from __future__ import annotations

from shutterhouse.plans.sql import IS_LIVE, latest_extract_ctes, runs_cte

# Connected components per date: propagate the minimum file id along `pairs` until convergence.
_GROUP_MEMBERS = """
arcs(extract_date, tail, head) AS (
    SELECT extract_date, mediafile_1_id, mediafile_2_id FROM pairs
    UNION ALL SELECT extract_date, mediafile_2_id, mediafile_1_id FROM pairs
),
reaches(extract_date, mediafile_id, label) AS (
    SELECT extract_date, tail, tail FROM arcs GROUP BY extract_date, tail HAVING tail < min(head)
    UNION
    SELECT arcs.extract_date, head, label
    FROM reaches JOIN arcs ON arcs.extract_date = reaches.extract_date AND tail = mediafile_id
    WHERE label < head
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY extract_date, group_id) AS group_size
    FROM (SELECT extract_date, mediafile_id, min(label) AS group_id FROM reaches GROUP BY ALL)
)"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE {latest_extract_ctes("duplicates")}, pairs AS (FROM duplicates), {_GROUP_MEMBERS}
SELECT mediafile_id, group_id, group_size,
       (SELECT count(*) FROM arcs WHERE tail = mediafile_id) AS direct_copies
FROM members
"""

CLEANUP_PLAN = f"""
WITH RECURSIVE {latest_extract_ctes("duplicates", "mediafiles", "tag_links")},
live AS (FROM mediafiles WHERE {IS_LIVE}),
pairs AS (
    SELECT duplicates.* FROM duplicates
    JOIN live a ON a.id = mediafile_1_id JOIN live b ON b.id = mediafile_2_id
    WHERE a.user_id = b.user_id
), {_GROUP_MEMBERS},
copies AS (
    SELECT mediafile_id,
           first(id) OVER (
               PARTITION BY group_id ORDER BY is_favorite DESC, uploaded_datetime, id
           ) AS keeper_id,
           user_id, group_size
    FROM members JOIN live ON id = mediafile_id
)
SELECT *, (
    SELECT count(*) FROM tag_links
    WHERE mediafile_id = copies.mediafile_id
      AND tag_id NOT IN (SELECT tag_id FROM tag_links WHERE mediafile_id = copies.keeper_id)
) AS tags_to_move
FROM copies WHERE mediafile_id <> keeper_id
"""

HOPS_FROM_ORIGINAL = f"""
WITH RECURSIVE {latest_extract_ctes("duplicates", "mediafiles")},
pairs AS (
    FROM duplicates
    WHERE mediafile_1_id IN (SELECT id FROM mediafiles)
      AND mediafile_2_id IN (SELECT id FROM mediafiles)
), {_GROUP_MEMBERS},
walks(mediafile_id, original_id, hops, group_size) AS (
    (SELECT id, id, 0, group_size FROM members JOIN mediafiles ON id = mediafile_id
     QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY uploaded_datetime, id) = 1)
    UNION
    SELECT head, original_id, hops + 1, group_size
    FROM walks JOIN arcs ON tail = mediafile_id WHERE hops + 1 < group_size
)
SELECT mediafile_id, original_id, min(hops) AS hops, file.user_id = original.user_id AS same_owner
FROM walks
JOIN mediafiles file ON file.id = mediafile_id
JOIN mediafiles original ON original.id = original_id
GROUP BY ALL
"""

GROUP_HISTORY = f"""
WITH RECURSIVE {runs_cte("duplicates")}, pairs AS (FROM app_duplicates), {_GROUP_MEMBERS}
SELECT now.extract_date, now.group_id, now.group_size,
       count(DISTINCT earlier.group_id) AS previous_groups,
       count(*) FILTER (earlier.group_id IS NULL) AS new_files,
       CASE WHEN previous_groups = 0 THEN 'new'
            WHEN previous_groups > 1 THEN 'merged'
            WHEN new_files = 0 AND max(earlier.group_size) = now.group_size THEN 'same'
            ELSE 'changed'
       END AS status
FROM members now
JOIN runs USING (extract_date)
LEFT JOIN members earlier
    ON earlier.extract_date = previous_date AND earlier.mediafile_id = now.mediafile_id
GROUP BY now.extract_date, now.group_id, now.group_size
"""
