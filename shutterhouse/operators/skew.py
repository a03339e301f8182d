"""Helpers for aggregating and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024

# An (aggregate function, input column) pair. The function must be able to merge its own partial
# results (sum, min or max).
MergeableAggregate = tuple[Callable[[Column], Column], Column]


def group_size() -> MergeableAggregate:
    """Return a mergeable aggregate that counts the rows in a group."""
    return F.sum, F.lit(1)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Aggregate by non-null `keys` and add the results to every row of each group.

    A window or a plain join would send a whole group to one task, so each group is salted with
    the hash of `salt_by`. Each salt bucket is aggregated, at most `NUM_SALT_BUCKETS` partial
    results per group are merged, and the totals are joined back on the salted key.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_keys = [*keys, "_salt"]
    partial_aggs = salted.groupBy(*salted_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_aggs.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_totals, salted_keys).select(*df.columns, *aggregates)


def prepare_skew_join_lookup(lookup: DataFrame, join_key: str) -> DataFrame:
    """Prepare a lookup table that is already partitioned by `join_key` for a skew join.

    Spark only splits a skewed partition if both sides of the join come directly from a shuffle.
    Wrapping the key in a no-op expression forces a new shuffle on the lookup side.
    """
    return lookup.withColumn(join_key, F.greatest(join_key, join_key))
