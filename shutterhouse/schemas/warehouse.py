"""Warehouse schemas: six dimensions, the tag bridge table and four fact tables.

Every table has a surrogate key `id`, and a fact row is also identified by its grain. A `*_id`
column holds an operational id, and a `*_key` column references the `id` of another warehouse
table. Facts are partitioned by date and SCD Type 2 tables by `is_current`, so that a run never
rewrites closed history.
"""

from __future__ import annotations

from datetime import date

from shutterhouse.schemas.table import PRIMARY_KEY, ForeignKey, Table, unique

# The first date in the date dimension. Daily snapshots start on the following day.
EPOCH = date(2020, 1, 1)

# The event types of the tagging fact.
TAG_ADDED = "Tag added"
TAG_REMOVED = "Tag removed"

VALIDITY_COLUMNS = {"start_date": "date", "end_date": "date", "is_current": "boolean"}
VALIDITY_RULES = {
    "end_not_before_start": "end_date >= start_date",
    "current_while_open": "is_current = (end_date IS NULL)",
}

# The partitions of an SCD Type 2 table that a run reads and overwrites.
CURRENT_VERSION_PARTITIONS = (True,)

ALBUM_MEASURES = ("mediafile_count", "favorites_count", "trashed_count")
ACTIVITY_MEASURES = ("num_files_uploaded_today", "total_files", "total_trashed_files")


def _not_negative(columns: tuple[str, ...]) -> dict[str, str]:
    return {f"{column}_not_negative": f"{column} >= 0" for column in columns}


DIM_USER = Table(
    "dim_user",
    {"id": "bigint", "user_id": "bigint", "email": "string", "display_name": "string"},
    unique=(PRIMARY_KEY, unique("user_id"), unique("email")),
)

DIM_DATE = Table(
    "dim_date",
    {
        "id": "bigint",
        "full_date": "date",
        "day": "smallint",
        "day_of_week": "smallint",
        "day_name": "string",
        "month": "smallint",
        "month_name": "string",
        "year": "smallint",
        "loaded_on": "date",
    },
    unique=(PRIMARY_KEY, unique("full_date")),
    rules={
        "day_in_range": "day BETWEEN 1 AND 31",
        "day_of_week_in_range": "day_of_week BETWEEN 1 AND 7",
        "month_in_range": "month BETWEEN 1 AND 12",
        "year_in_range": "year BETWEEN 1900 AND 2100",
    },
)

DIM_MEDIAFILE = Table(
    "dim_mediafile",
    {
        "id": "bigint",
        "mediafile_id": "bigint",
        "uploaded_datetime": "timestamp",
        "loaded_on": "date",
    },
    unique=(PRIMARY_KEY, unique("mediafile_id")),
)


def _collection_dimension(name: str, source_id_column: str) -> Table:
    return Table(
        name,
        {
            "id": "bigint",
            source_id_column: "bigint",
            "user_key": "bigint",
            "name": "string",
            "is_deleted": "boolean",
            "loaded_on": "date",
            "deleted_on": "date",
        },
        nullable=("deleted_on",),
        unique=(PRIMARY_KEY, unique(source_id_column)),
        foreign_keys=(ForeignKey("user_key", DIM_USER),),
        defaults={"is_deleted": False, "deleted_on": None},
    )


DIM_ALBUM = _collection_dimension("dim_album", "album_id")
DIM_TAG = _collection_dimension("dim_tag", "tag_id")

DIM_USER_PREFERENCES = Table(
    "dim_user_preferences",
    {
        "id": "bigint",
        "user_preferences_id": "bigint",
        "user_key": "bigint",
        **VALIDITY_COLUMNS,
        "is_dark_theme": "boolean",
        "is_ai_allowed": "boolean",
    },
    nullable=("end_date",),
    unique=(PRIMARY_KEY, unique("user_key", among="is_current")),
    rules=VALIDITY_RULES,
    foreign_keys=(ForeignKey("user_key", DIM_USER),),
    partition_by="is_current",
)

TAG_BRIDGE = Table(
    "bridge_tags_mediafiles",
    {
        "id": "bigint",
        "mediafiles_tags_id": "bigint",
        "mediafile_key": "bigint",
        "tag_key": "bigint",
        **VALIDITY_COLUMNS,
    },
    nullable=("end_date",),
    unique=(PRIMARY_KEY, unique("mediafile_key", "tag_key", among="is_current")),
    rules=VALIDITY_RULES,
    foreign_keys=(
        ForeignKey("mediafile_key", DIM_MEDIAFILE),
        ForeignKey("tag_key", DIM_TAG),
    ),
    partition_by="is_current",
)

FACT_ALBUM_STATS = Table(
    "fact_album_stats",
    dict.fromkeys(("id", "album_key", "date_key", *ALBUM_MEASURES), "bigint"),
    unique=(unique("album_key", "date_key"), PRIMARY_KEY),
    rules=_not_negative(ALBUM_MEASURES),
    foreign_keys=(ForeignKey("album_key", DIM_ALBUM), ForeignKey("date_key", DIM_DATE)),
    partition_by="date_key",
)

FACT_MEDIAFILE_ACTIVITY = Table(
    "fact_mediafile_activity",
    dict.fromkeys(("id", "date_key", "user_key", *ACTIVITY_MEASURES), "bigint"),
    unique=(unique("date_key", "user_key"), PRIMARY_KEY),
    rules=_not_negative(ACTIVITY_MEASURES),
    foreign_keys=(ForeignKey("date_key", DIM_DATE), ForeignKey("user_key", DIM_USER)),
    partition_by="date_key",
)

FACT_DUPLICATES = Table(
    "fact_duplicate_mediafiles",
    {
        "id": "bigint",
        "date_key": "bigint",
        "user_key": "bigint",
        "mediafile1_key": "bigint",
        "mediafile2_key": "bigint",
        "duplicate_pair_count": "bigint",
    },
    unique=(unique("date_key", "mediafile1_key", "mediafile2_key"), PRIMARY_KEY),
    rules={
        "pair_count_positive": "duplicate_pair_count >= 1",
        "smaller_key_first": "mediafile1_key < mediafile2_key",
    },
    foreign_keys=(
        ForeignKey("date_key", DIM_DATE),
        ForeignKey("user_key", DIM_USER),
        ForeignKey("mediafile1_key", DIM_MEDIAFILE),
        ForeignKey("mediafile2_key", DIM_MEDIAFILE),
    ),
    defaults={"duplicate_pair_count": 1},
    partition_by="date_key",
)

FACT_TAGGING_ACTIVITY = Table(
    "fact_tagging_activity",
    {
        "id": "bigint",
        "date_key": "bigint",
        "bridge_tag_key": "bigint",
        "event_type": "string",
        "event_count": "bigint",
    },
    unique=(unique("date_key", "bridge_tag_key", "event_type"), PRIMARY_KEY),
    rules={"event_count_positive": "event_count >= 1"},
    foreign_keys=(
        ForeignKey("date_key", DIM_DATE),
        ForeignKey("bridge_tag_key", TAG_BRIDGE),
    ),
    defaults={"event_count": 1},
    partition_by="date_key",
)

FACTS = (
    FACT_ALBUM_STATS,
    FACT_MEDIAFILE_ACTIVITY,
    FACT_DUPLICATES,
    FACT_TAGGING_ACTIVITY,
)

WAREHOUSE_TABLES = (
    DIM_USER,
    DIM_DATE,
    DIM_MEDIAFILE,
    DIM_ALBUM,
    DIM_TAG,
    DIM_USER_PREFERENCES,
    TAG_BRIDGE,
    *FACTS,
)
