"""DuckDB SQL for the model job output columns that do not depend on a trained model."""

from __future__ import annotations

from shutterhouse.plans.sql import LATEST_DATE, UPLOAD_DAY, latest_extract_ctes

DISCARDED_FILES = f"""
WITH {latest_extract_ctes("mediafiles")}
SELECT id AS mediafile_id,
       id NOT IN (SELECT id FROM mediafiles WHERE trashed_datetime IS NULL) AS was_discarded
FROM app_mediafiles
WHERE trashed_datetime IS NULL
  AND extract_date = (SELECT max(previous_date) FROM runs WHERE run_no >= 3)
"""

UPLOADS_IN_LAST_PERIODS = f"""
WITH {latest_extract_ctes("mediafiles")},
ages AS (SELECT user_id, {LATEST_DATE} - {UPLOAD_DAY} AS days_ago FROM mediafiles)
SELECT user_id, count(*) FILTER (days_ago BETWEEN 14 AND 27) AS previous_uploads,
       count(*) FILTER (days_ago BETWEEN 0 AND 13) AS actual_uploads
FROM ages GROUP BY user_id HAVING max(days_ago) >= 14
"""

USER_FEATURES = f"""
WITH {latest_extract_ctes("mediafiles", "tag_links")}
SELECT user_id, ln(count(*)) AS log_files, avg(is_favorite::INT) AS favorite_share,
       count(trashed_datetime) / count(*) AS trashed_share,
       avg((id IN (SELECT mediafile_id FROM tag_links))::INT) AS tagged_share
FROM mediafiles GROUP BY user_id
"""
