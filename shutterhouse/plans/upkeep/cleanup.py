"""Delete expired trash, orphaned collections and dormant accounts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.times import is_by_end_of_day
from shutterhouse.operators.deletes import DeleteResult, cascade_delete
from shutterhouse.operators.integrity import check_foreign_keys
from shutterhouse.schemas.operational import (
    ALBUMS,
    MEDIAFILES,
    PREFERENCES,
    TAGS,
    USERS,
)
from shutterhouse.schemas.table import Table

TRASH_RETENTION_DAYS = 30
DORMANT_AFTER_DAYS = 60


def purge_expired_rows(
    tables: Mapping[Table, DataFrame],
    as_of: date,
    retention_days: int = TRASH_RETENTION_DAYS,
) -> DeleteResult:
    """Delete files trashed more than `retention_days` ago, and albums and tags without an owner.

    The delete cascades to their links and duplicate pairs. Albums and tags left empty are retained.
    """
    expired = is_by_end_of_day(
        as_of - timedelta(days=retention_days + 1), F.col("trashed_datetime")
    )
    orphans = {
        table: check_foreign_keys(tables[table], tables[USERS], {"user_id": "id"})
        for table in (ALBUMS, TAGS)
    }
    return cascade_delete(tables, {MEDIAFILES: expired, **orphans})


def list_purged_rows(result: DeleteResult) -> DataFrame:
    """List the purged rows, flagging those deleted by a cascade from their parent."""
    return union_all(
        ids.select(
            F.lit(table.name).alias("table_name"),
            "id",
            F.lit(table not in (MEDIAFILES, ALBUMS, TAGS)).alias("cascaded"),
        )
        for table, ids in result.deleted.items()
    )


def delete_dormant_users(
    tables: Mapping[Table, DataFrame],
    as_of: date,
    inactive_days: int = DORMANT_AFTER_DAYS,
) -> DeleteResult:
    """Delete users with no uploads for more than `inactive_days`, along with their preferences.

    The delete is restricted for users who still own files. Albums and tags are left orphaned.
    """
    is_old = is_by_end_of_day(
        as_of - timedelta(days=inactive_days + 1), F.col("uploaded_datetime")
    )
    active_user_ids = (
        tables[MEDIAFILES].filter(~is_old).selectExpr("user_id AS id").distinct()
    )
    return cascade_delete(
        tables, {USERS: tables[USERS].join(active_user_ids, "id", "left_anti")}
    )


def get_deletion_outcomes(
    tables: Mapping[Table, DataFrame], result: DeleteResult
) -> DataFrame:
    """Return the outcome of each requested user deletion, with counts of dependent rows."""
    outcomes = union_all(
        ids[USERS].selectExpr("id AS user_id", f"'{outcome}' AS outcome")
        for outcome, ids in {
            "deleted": result.deleted,
            "refused": result.refused,
        }.items()
    )
    metrics = {
        "files_owned": (MEDIAFILES, "refused"),
        "preferences_deleted": (PREFERENCES, "deleted"),
        "albums_orphaned": (ALBUMS, "deleted"),
        "tags_orphaned": (TAGS, "deleted"),
    }
    child_rows = union_all(
        tables[table].selectExpr("user_id", f"1 AS {name}")
        for name, (table, _) in metrics.items()
    )
    totals = child_rows.groupBy("user_id").agg(
        *(F.count(name).alias(name) for name in metrics)
    )
    metric_columns = {
        name: F.coalesce(F.when(F.col("outcome") == outcome, F.col(name)), F.lit(0))
        for name, (_, outcome) in metrics.items()
    }
    return outcomes.join(totals, "user_id", "left").withColumns(metric_columns)
