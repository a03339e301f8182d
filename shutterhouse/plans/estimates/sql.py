"""DuckDB reference queries for the exact values that the estimates approximate."""

from __future__ import annotations

from shutterhouse.plans.ingest.sql import LIST_NAMES
from shutterhouse.plans.sql import UPLOAD_DAY, latest_extract_ctes
from shutterhouse.schemas.feeds import TEXT_FEEDS, get_text_fields

EXACT_UPLOADERS = f"""
WITH {latest_extract_ctes("mediafiles")}
SELECT grain, date_trunc(grain, {UPLOAD_DAY})::DATE AS period_start, count(*) AS uploads,
       count(DISTINCT user_id) AS users
FROM mediafiles, (VALUES ('day'), ('week'), ('month')) grains(grain)
GROUP BY ALL
"""

LIFETIMES_PER_MONTH = f"""
WITH {latest_extract_ctes("mediafiles")}
SELECT date_trunc('month', {UPLOAD_DAY})::DATE AS upload_month,
       list_sort(list((epoch_us(trashed_datetime) - epoch_us(uploaded_datetime)) // 1000000))
           AS lifetimes
FROM mediafiles WHERE trashed_datetime >= uploaded_datetime
GROUP BY ALL
"""

EXACT_TAG_COUNTS = f"""
WITH {LIST_NAMES}
SELECT name, count(*) AS occurrences FROM list_names WHERE kind = 'tag' GROUP BY ALL
"""

EXACT_FEED_PROFILE = " UNION ALL ".join(f"""
SELECT '{feed.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
       max(length({name})) AS max_length, count(DISTINCT {name}) AS distinct_values
FROM {feed.name}""" for feed in TEXT_FEEDS for name in get_text_fields(feed))
