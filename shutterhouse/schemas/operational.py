"""The eight normalised tables that hold the media library's current state."""

from __future__ import annotations

from shutterhouse.schemas.table import (
    PRIMARY_KEY,
    Default,
    ForeignKey,
    OnDelete,
    Table,
    unique,
)

USERS = Table(
    "app_users",
    {"id": "bigint", "email": "string", "display_name": "string"},
    unique=(PRIMARY_KEY, unique("email")),
)

MEDIAFILES = Table(
    "app_mediafiles",
    {
        "id": "bigint",
        "user_id": "bigint",
        "object_storage_url": "string",
        "is_favorite": "boolean",
        "trashed_datetime": "timestamp",
        "uploaded_datetime": "timestamp",
    },
    nullable=("trashed_datetime",),
    unique=(PRIMARY_KEY, unique("object_storage_url")),
    foreign_keys=(ForeignKey("user_id", USERS, OnDelete.REFUSE),),
    defaults={
        "is_favorite": False,
        "trashed_datetime": None,
        "uploaded_datetime": Default.LOAD_TIME,
    },
)


def _collection(name: str) -> Table:
    """Define the album or tag table. Both hold named sets of files owned by one user."""
    timestamp_columns = ("created_datetime", "updated_datetime", "viewed_datetime")
    return Table(
        name,
        {"id": "bigint", "user_id": "bigint", "name": "string"}
        | dict.fromkeys(timestamp_columns, "timestamp"),
        unique=(PRIMARY_KEY, unique("user_id", "name")),
        foreign_keys=(ForeignKey("user_id", USERS, OnDelete.ORPHAN),),
        defaults=dict.fromkeys(timestamp_columns, Default.LOAD_TIME),
    )


def _links(name: str, id_column: str, collection: Table) -> Table:
    """Define the many-to-many junction table between files and albums or tags."""
    return Table(
        name,
        {"id": "bigint", "mediafile_id": "bigint", id_column: "bigint"},
        unique=(PRIMARY_KEY, unique("mediafile_id", id_column)),
        foreign_keys=(
            ForeignKey("mediafile_id", MEDIAFILES, OnDelete.CASCADE),
            ForeignKey(id_column, collection, OnDelete.CASCADE),
        ),
    )


ALBUMS = _collection("app_albums")
TAGS = _collection("app_tags")
ALBUM_LINKS = _links("app_album_links", "album_id", ALBUMS)
TAG_LINKS = _links("app_tag_links", "tag_id", TAGS)

DUPLICATES = Table(
    "app_duplicates",
    {"id": "bigint", "mediafile_1_id": "bigint", "mediafile_2_id": "bigint"},
    unique=(PRIMARY_KEY, unique("mediafile_1_id", "mediafile_2_id")),
    rules={"smaller_file_first": "mediafile_1_id < mediafile_2_id"},
    foreign_keys=(
        ForeignKey("mediafile_1_id", MEDIAFILES, OnDelete.CASCADE),
        ForeignKey("mediafile_2_id", MEDIAFILES, OnDelete.CASCADE),
    ),
)

PREFERENCES = Table(
    "app_preferences",
    {
        "id": "bigint",
        "user_id": "bigint",
        "is_dark_theme": "boolean",
        "is_ai_allowed": "boolean",
    },
    unique=(PRIMARY_KEY, unique("user_id")),
    foreign_keys=(ForeignKey("user_id", USERS, OnDelete.CASCADE),),
    defaults={"is_dark_theme": True, "is_ai_allowed": False},
)

PREFERENCE_FLAGS = ("is_dark_theme", "is_ai_allowed")

# Dependency order: parent tables come before the tables that reference them.
OPERATIONAL_TABLES = (
    USERS,
    MEDIAFILES,
    ALBUMS,
    TAGS,
    ALBUM_LINKS,
    TAG_LINKS,
    DUPLICATES,
    PREFERENCES,
)
