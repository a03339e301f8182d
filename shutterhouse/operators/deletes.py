"""Delete rows according to the ON DELETE actions of declared foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.schemas.table import OnDelete, Table
from shutterhouse.workspace import materialize


@dataclass(frozen=True)
class DeleteResult:
    """The `deleted` ids, requested but `refused` ids, and `remaining` rows per affected table."""

    deleted: Mapping[Table, DataFrame]
    refused: Mapping[Table, DataFrame]
    remaining: Mapping[Table, DataFrame]


def cascade_delete(
    tables: Mapping[Table, DataFrame], requests: Mapping[Table, DataFrame | Column]
) -> DeleteResult:
    """Delete the requested rows and cascade to their dependent rows in `tables`.

    A request is a DataFrame of ids or a condition. A requested row is refused, without blocking
    the others, if an `OnDelete.REFUSE` foreign key references it before the deletion. Deletes do
    not cascade from parents that were already missing.
    """
    deleted, refused, remaining = {}, {}, {}
    for table in sorted(tables, key=lambda t: len(t.with_ancestors())):
        df, request = tables[table], requests.get(table)
        ids_to_delete = [
            _referencing_ids(df, key.column, deleted[key.parent])
            for key in table.foreign_keys
            if key.on_delete is OnDelete.CASCADE and key.parent in deleted
        ]
        if request is not None:
            requested = _requested_ids(df, request)
            if restricted_ids := _restricted_parent_ids(table, tables):
                blocked = requested.join(
                    union_all(restricted_ids).distinct(), "id", "left_semi"
                )
                refused[table] = materialize(blocked, "refused")
                requested = requested.join(refused[table], "id", "left_anti")
            ids_to_delete.append(requested)
        if not ids_to_delete:
            continue
        deleted[table] = materialize(union_all(ids_to_delete).distinct(), "deleted")
        if (
            isinstance(request, Column)
            and len(ids_to_delete) == 1
            and table not in refused
        ):
            # No cascades or restrictions apply, so filter on the condition to avoid a shuffle.
            remaining[table] = df.filter(~request.eqNullSafe(True))
        else:
            remaining[table] = df.join(deleted[table], "id", "left_anti")
    return DeleteResult(deleted, refused, remaining)


def _requested_ids(df: DataFrame, request: DataFrame | Column) -> DataFrame:
    if isinstance(request, Column):
        return df.filter(request).select("id")
    return _referencing_ids(df, "id", request)


def _referencing_ids(df: DataFrame, column: str, target_ids: DataFrame) -> DataFrame:
    return df.join(
        target_ids.select(F.col("id").alias(column)), column, "left_semi"
    ).select("id")


def _restricted_parent_ids(
    parent: Table, tables: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    return [
        df.select(F.col(key.column).alias("id"))
        for child, df in tables.items()
        for key in child.foreign_keys
        if key.parent is parent and key.on_delete is OnDelete.REFUSE
    ]
