"""Insert, upsert, high-water-mark and soft-delete loads for tables of any schema.

Each operator takes the target table and returns its state after the load, with an `action` on
every row. Key columns must not be null. If the target has an `id` column and the source does not,
`id` is a surrogate key: existing rows keep their ids and new rows get ids greater than `ids_above`.
This defaults to the target's maximum id; pass it if it is already known or if the target is only
part of a table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.functions.logic import any_of
from shutterhouse.functions.text import as_json
from shutterhouse.operators.changes import (
    ACTION,
    FLAGGED,
    INSERTED,
    KEPT,
    UPDATED,
    with_action,
)
from shutterhouse.operators.keys import (
    SURROGATE_KEY,
    assign_sequential_keys,
    highest,
    assign_sparse_keys,
)

STORED = "_stored"
INCOMING = "_incoming"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column | None = None
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order_by` (default: lowest values).

    Uses an aggregation instead of a window, so hot keys are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    values = F.struct(*value_columns)
    first = F.min(values) if order_by is None else F.min_by(values, order_by)
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], date_column: str) -> DataFrame:
    """Return the row with the latest date for each key."""
    return first_per_key(df, keys, -F.unix_date(date_column))


def insert_missing(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    *,
    ids_above: int | None = None,
    ids_in_key_order: bool = False,
) -> DataFrame:
    """Insert the first source row by `order_by` for each new key. Existing rows are unchanged.

    With `ids_in_key_order`, new ids are consecutive and increase with the key.
    """
    new_df = first_per_key(source, keys, order_by).join(
        target.select(*keys), list(keys), "left_anti"
    )
    return _append_new_rows(target, new_df, keys, ids_above, ids_in_key_order)


def append_above_watermark(
    target: DataFrame,
    source: DataFrame,
    key: str,
    *,
    mark: int | None = None,
    ids_above: int | None = None,
    ids_in_key_order: bool = False,
) -> DataFrame:
    """Append source rows whose unique `key` exceeds `mark` (default: the target's maximum, or 0).

    The watermark is pushed down to the source scan as a literal filter, so no join is needed. The
    trade-off is that late-arriving rows at or below the watermark are never loaded.
    """
    new_df = source.filter(F.col(key) > highest(target, key, known=mark))
    return _append_new_rows(target, new_df, [key], ids_above, ids_in_key_order)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    updates: Sequence[str] | Mapping[str, Column],
    *,
    ids_above: int | None = None,
    keep_previous: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and overwrite only the `updates` columns of matched rows, even with nulls.

    `updates` may map each column to an expression over `stored(...)` and `incoming(...)`. For each
    name in `keep_previous`, the old value is returned as `previous_<name>`. Duplicate source keys
    fail the job because the match would be ambiguous.
    """
    if not isinstance(updates, Mapping):
        updates = {name: incoming(name) for name in updates}
    is_new = F.col(STORED).isNull()
    is_matched = ~is_new & F.col(INCOMING).isNotNull()
    is_changed = any_of(
        ~value.eqNullSafe(stored(name)) for name, value in updates.items()
    )
    insert_exprs = inserted_values(target, source, keys)

    def merge_column(name: str) -> Column:
        value = F.when(is_new, insert_exprs[name])
        if name in updates:
            value = value.when(is_matched, updates[name])
        return value.otherwise(stored(name)).alias(name)

    action = (
        F.when(is_new, INSERTED).when(is_matched & is_changed, UPDATED).otherwise(KEPT)
    )
    merged = join_target_and_source(target, source, keys).select(
        *(
            name if name in keys else merge_column(name)
            for name in target.drop(ACTION).columns
        ),
        action.alias(ACTION),
        *(stored(name).alias(f"previous_{name}") for name in keep_previous),
    )
    return with_new_ids(merged, target, source, keys, ids_above)


def soft_delete_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Set `flag_column` on rows missing from a full source snapshot. It is never cleared."""
    source_keys = source.select(*keys).distinct().withColumn("_present", F.lit(True))
    is_newly_deleted = F.col("_present").isNull() & ~F.col(flag_column)
    df = with_action(target, KEPT)
    updates = {
        ACTION: F.when(is_newly_deleted, FLAGGED).otherwise(F.col(ACTION)),
        flag_column: F.col(flag_column) | is_newly_deleted,
    }
    return (
        df.join(source_keys, list(keys), "left")
        .withColumns(updates)
        .select(*df.columns)
    )


def replace_slice(
    target: DataFrame, source: DataFrame, column: str, value: object
) -> DataFrame:
    """Replace the rows where `column` equals `value` with `source`, which may be empty."""
    unchanged_df = target.filter(~F.col(column).eqNullSafe(value))
    return with_action(unchanged_df, KEPT).unionByName(with_action(source, INSERTED))


def join_target_and_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join target and source into one row per key, failing on duplicate source keys.

    The `STORED` and `INCOMING` marker columns are null where that side has no row.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        values = (
            f"`{name}` AS `{prefix}_{name}`" for name in df.columns if name not in keys
        )
        return df.selectExpr(*keys, f"true AS {prefix}", *values)

    message = F.concat(
        F.lit("Cannot merge, because the source repeats the key "), as_json(*keys)
    )
    validated = (
        source.withColumn(
            "_copy", F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
        )
        .filter(F.when(F.col("_copy") == 1, True).otherwise(F.raise_error(message)))
        .drop("_copy")
    )
    return prefix_columns(target, STORED).join(
        prefix_columns(validated, INCOMING), list(keys), "full"
    )


def stored(name: str) -> Column:
    """Reference a target-side column in the output of `join_target_and_source`."""
    return F.col(f"{STORED}_{name}")


def incoming(name: str) -> Column:
    """Reference a source-side column in the output of `join_target_and_source`."""
    return F.col(f"{INCOMING}_{name}")


def inserted_values(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> dict[str, Column]:
    """Return column expressions for an inserted row: the source values, and a null id if needed."""
    values = {name: incoming(name) for name in source.columns if name not in keys}
    if _needs_ids(target, source):
        values[SURROGATE_KEY] = F.lit(None).cast("bigint")
    return values


def with_new_ids(
    merged: DataFrame,
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    ids_above: int | None,
) -> DataFrame:
    """Assign surrogate keys to the rows inserted by a merge, shuffling only those rows."""
    if not _needs_ids(target, source):
        return merged
    # The generator blocks optimizer pushdown, so both branches reuse the join's shuffles.
    df = merged.selectExpr("inline(array(struct(*)))")
    is_new = F.col(ACTION) == INSERTED
    max_id = highest(target, SURROGATE_KEY, known=ids_above)
    return df.filter(~is_new).union(assign_sparse_keys(df.filter(is_new), keys, max_id))


def _needs_ids(target: DataFrame, source: DataFrame) -> bool:
    return SURROGATE_KEY in target.columns and SURROGATE_KEY not in source.columns


def _append_new_rows(
    target: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ids_above: int | None,
    sequential: bool,
) -> DataFrame:
    if _needs_ids(target, new_df):
        max_id = highest(target, SURROGATE_KEY, known=ids_above)
        new_df = (
            assign_sequential_keys(new_df, keys, max_id)
            if sequential
            else assign_sparse_keys(new_df, keys, max_id)
        )
    existing_df = with_action(target, KEPT)
    return existing_df.unionByName(
        new_df.withColumn(ACTION, F.lit(INSERTED)).select(*existing_df.columns)
    )
