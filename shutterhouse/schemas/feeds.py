"""Schemas for the four import feeds: unvalidated strings plus each row's delivery date.

`line_no` records arrival order in feeds that are deduplicated by keeping the first row per key.
"""

from __future__ import annotations

from shutterhouse.schemas.table import Table

MEDIAFILE_FEED = Table(
    "feed_mediafiles",
    {
        "line_no": "bigint",
        "user_name": "string",
        "user_email": "string",
        "object_storage_url": "string",
        "is_favorite": "string",
        "trashed_datetime": "string",
        "uploaded_datetime": "string",
        "delivery_date": "date",
    },
    nullable=("trashed_datetime",),
)

LIST_FEED = Table(
    "feed_albums_tags",
    {
        "object_storage_url": "string",
        "album_names": "string",
        "tag_names": "string",
        "delivery_date": "date",
    },
    nullable=("album_names", "tag_names"),
)

PAIR_FEED = Table(
    "feed_duplicates",
    {
        "object_storage_url_1": "string",
        "object_storage_url_2": "string",
        "delivery_date": "date",
    },
    rules={"pair_of_two_files": "object_storage_url_1 <> object_storage_url_2"},
)

PREFERENCE_FEED = Table(
    "feed_preferences",
    {
        "line_no": "bigint",
        "file_name": "string",
        "raw_line": "string",
        "delivery_date": "date",
    },
)

# The fields in each line of the preferences feed, in positional order.
PREFERENCE_FIELDS = {
    "user_email": "string",
    "dark_theme": "boolean",
    "is_ai": "boolean",
}

TEXT_FEEDS = (MEDIAFILE_FEED, LIST_FEED, PAIR_FEED)
FEEDS = (*TEXT_FEEDS, PREFERENCE_FEED)

# Media file feed rows that passed validation, cast to their target types.
VALID_MEDIAFILE_ROWS = Table(
    "valid_mediafile_rows",
    {
        **MEDIAFILE_FEED.columns,
        "is_favorite": "boolean",
        "trashed_datetime": "timestamp",
        "uploaded_datetime": "timestamp",
    },
    nullable=("trashed_datetime",),
)

# Rejected feed rows; `record` holds their raw values as JSON.
QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        "reason": "string",
        "record": "string",
        "set_aside_at": "timestamp",
    },
)


def get_text_fields(feed: Table) -> list[str]:
    """Return the CSV column names of a text feed, in file order."""
    return [name for name, data_type in feed.columns.items() if data_type == "string"]
