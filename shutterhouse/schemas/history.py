"""Schemas for tables that track history not captured in the warehouse."""

from __future__ import annotations

from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import VALIDITY_COLUMNS

STATE_COLUMNS = {"is_favorite": "boolean", "trashed_datetime": "timestamp"}

FILE_STATE = Table(
    "mediafile_state",
    {
        "mediafile_id": "bigint",
        "user_id": "bigint",
        "uploaded_datetime": "timestamp",
        "first_seen": "date",
        **STATE_COLUMNS,
        "times_changed": "bigint",
    },
    nullable=("trashed_datetime",),
)

FILE_STATE_VERSIONS = Table(
    "mediafile_state_versions",
    {"mediafile_id": "bigint", **VALIDITY_COLUMNS, **STATE_COLUMNS},
    nullable=("end_date", "trashed_datetime"),
    partition_by="is_current",
)

ALBUM_MEMBERSHIP = Table(
    "album_membership",
    {
        "mediafile_id": "bigint",
        "album_id": "bigint",
        **VALIDITY_COLUMNS,
        "link_id": "bigint",
    },
    nullable=("end_date",),
    partition_by="is_current",
)

TAG_LINK_KEYS = Table(
    "tag_link_keys",
    {
        "mediafile_id": "bigint",
        "tag_id": "bigint",
        "id": "bigint",
        "assigned_on": "date",
    },
)

MILESTONES = (
    "first_seen",
    "favored_on",
    "filed_on",
    "tagged_on",
    "trashed_on",
    "removed_on",
)

FILE_LIFECYCLE = Table(
    "mediafile_lifecycle",
    {"mediafile_id": "bigint"} | dict.fromkeys(MILESTONES, "date"),
    nullable=MILESTONES[1:],
)

TAG_SNAPSHOT = Table(
    "tag_snapshot",
    {
        "tag_id": "bigint",
        "full_date": "date",
        "files_uploaded_today": "bigint",
        "live_files": "bigint",
        "trashed_files": "bigint",
    },
    partition_by="full_date",
)
