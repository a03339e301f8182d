"""Trace stored fact rows back to the load that inserted them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.errors import ConstraintError
from shutterhouse.frames import union_all
from shutterhouse.operators.changes import INSERTED
from shutterhouse.operators.integrity import check_unique
from shutterhouse.sources.store import Commit, StoredTable


def require_unique_ids(stored: StoredTable) -> None:
    """Raise `ConstraintError` on duplicate ids. Null ids are already rejected on write."""
    if duplicates := check_unique(stored.read(), ["id"]).sort("id").take(1):
        raise ConstraintError(
            f"Several rows of {stored.table.name} have the id {duplicates[0].id}."
        )


def with_first_ids(stored: StoredTable, commits: Mapping[date, Commit]) -> DataFrame:
    """Return a fact's rows with their load date (`loaded_on`) and original id (`first_id`).

    `commits` maps each load date to the fact's commit after that load, oldest first. Folders are
    immutable, so an insert-only folder that is still in use is read once for both the original and
    current ids. Only rewritten rows are joined to their original versions, on the table's grain.
    """

    def read_with_lineage(load_date: date | None, folders: set[str]) -> DataFrame:
        lineage_columns = {
            "loaded_on": F.lit(load_date).cast("date"),
            "first_id": F.col("id"),
        }
        return stored.read_folders(folders).withColumns(lineage_columns)

    rewritten_folders = set(stored.last_commit().folders)
    prev_commit = Commit(0, stored.table.ddl)
    unchanged = []
    superseded = [read_with_lineage(None, set())]
    for load_date, commit in commits.items():
        new_folders = set(commit.folders) - set(prev_commit.folders)
        is_insert_only = commit.counts[INSERTED] == commit.counts["written"]
        retained_folders = new_folders & rewritten_folders if is_insert_only else set()
        if retained_folders:
            unchanged.append(read_with_lineage(load_date, retained_folders))
        if other_folders := new_folders - retained_folders:
            is_new = F.col("id") > prev_commit.highest.get("id", 0)
            superseded.append(
                read_with_lineage(load_date, other_folders).filter(is_new)
            )
        rewritten_folders = rewritten_folders - retained_folders
        prev_commit = commit
    grain = list(stored.table.grain)
    first_ids = union_all(superseded).select(*grain, "loaded_on", "first_id")
    return union_all(
        [
            *unchanged,
            stored.read_folders(rewritten_folders).join(first_ids, grain, "left"),
        ]
    )
