"""Table and column metadata that lets albums and tags share the same processing logic."""

from __future__ import annotations

from dataclasses import dataclass

from shutterhouse.schemas.operational import ALBUM_LINKS, ALBUMS, TAG_LINKS, TAGS
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import DIM_ALBUM, DIM_TAG


@dataclass(frozen=True)
class Collection:
    """The columns, operational tables and dimension for one collection type (album or tag)."""

    kind: str
    list_column: str
    id_column: str
    table: Table
    links: Table
    dimension: Table


ALBUM = Collection("album", "album_names", "album_id", ALBUMS, ALBUM_LINKS, DIM_ALBUM)
TAG = Collection("tag", "tag_names", "tag_id", TAGS, TAG_LINKS, DIM_TAG)

COLLECTIONS = (ALBUM, TAG)
