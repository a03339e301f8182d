"""Building blocks for the DuckDB statements that spell out each job's exact result.

The statements follow the definitions, not the jobs' methods: a snapshot is a range join with
conditional counts, a history is found from all extracts at once. They read the data folder's
tables by name, and exist so that tests can check the jobs against something independent.
"""

from __future__ import annotations

ALL_SOURCES = (
    "users",
    "mediafiles",
    "albums",
    "tags",
    "album_links",
    "tag_links",
    "duplicates",
    "preferences",
)


def runs_cte(*tables: str) -> str:
    """Define `runs`: the numbered extract dates of the named `app_` tables."""
    dates = " UNION ALL ".join(
        f"SELECT extract_date FROM app_{table}" for table in tables
    )
    return f"""
runs AS (
    SELECT extract_date, row_number() OVER by_date AS run_no,
           lag(extract_date) OVER by_date AS previous_date,
           lead(extract_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT extract_date FROM ({dates}))
    WINDOW by_date AS (ORDER BY extract_date)
)"""


LATEST_DATE = "(SELECT max(extract_date) FROM runs)"


def latest_extract_ctes(*tables: str) -> str:
    """Define `runs`, and the latest extract of each table under its name without `app_`."""
    latest = (
        f"{table} AS (SELECT * FROM app_{table} WHERE extract_date = {LATEST_DATE})"
        for table in tables
    )
    return ",\n".join([runs_cte(*tables), *latest])


def utc_date_sql(moment: str) -> str:
    """Return the UTC day of an instant, whatever the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({moment})) AS DATE)"


def date_range_sql(first: str, last: str) -> str:
    """Generate a row per day from `first` through `last`."""
    span = f"CAST({first} AS TIMESTAMP), CAST({last} AS TIMESTAMP), INTERVAL 1 DAY"
    return f"CAST(unnest(generate_series({span})) AS DATE)"


def membership_versions_sql(source: str, keys: str) -> str:
    """Select a version per unbroken series of runs in which `source` holds `keys`."""
    return f"""
    SELECT {keys}, min(extract_date) AS start_date,
           last(next_date ORDER BY run_no) AS end_date, end_date IS NULL AS is_current,
           arg_min(id, run_no) AS link_id
    FROM (
        SELECT *, run_no - row_number() OVER (PARTITION BY {keys} ORDER BY run_no) AS series
        FROM {source} JOIN runs USING (extract_date)
    )
    GROUP BY {keys}, series"""


UPLOAD_DAY = utc_date_sql("uploaded_datetime")
TRASH_DAY = utc_date_sql("trashed_datetime")

IS_LIVE = f"(trashed_datetime IS NULL OR {TRASH_DAY} > {LATEST_DATE})"

# Counts over files joined to a `full_date`.
COUNT_UPLOADED = f"count(*) FILTER ({UPLOAD_DAY} = full_date)"
COUNT_PRESENT = f"count(*) FILTER ({UPLOAD_DAY} <= full_date)"
COUNT_TRASHED = (
    f"count(*) FILTER ({UPLOAD_DAY} <= full_date AND {TRASH_DAY} <= full_date)"
)
COUNT_LIVE = (
    f"count(*) FILTER ({UPLOAD_DAY} <= full_date"
    f" AND (trashed_datetime IS NULL OR {TRASH_DAY} > full_date))"
)
