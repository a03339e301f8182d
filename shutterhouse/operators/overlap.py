"""An exact set similarity join that avoids generating every pair of sets with a common element.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If a set needs `n` shared
elements, any `n - 1` of its elements can be deferred during candidate generation, because every
true match still shares one of the rest. Each set defers its most frequent elements, so an element
found in a large fraction of all sets is only used to verify candidates, never to generate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.operators.skew import group_size, with_group_totals
from shutterhouse.workspace import materialize

# Keeps floating-point error from raising a required overlap above its true value.
_ROUNDING_FACTOR = 1 - 1e-12

_DEFERRED_PER_BUCKET = 256


def find_overlapping_sets(
    members: DataFrame, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Return every pair of sets that meets the `min_shared` and `min_jaccard` thresholds.

    `members` contains distinct rows of `set` and `element`. Each pair appears once, smaller set
    first, as `set_a`, `set_b`, `size_a`, `size_b`, `shared` and `jaccard`. The input is read
    twice, so materialize it if it is the result of a join.
    """

    def get_min_overlap(size_a: Column, size_b: Column) -> Column:
        jaccard_bound = (size_a + size_b) * (
            min_jaccard / (1 + min_jaccard) * _ROUNDING_FACTOR
        )
        return F.greatest(F.lit(min_shared), F.ceil(jaccard_bound))

    size = F.col("size")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    eligible = _filter_candidate_members(members, min_shared)
    # A set only probes sets at least as large, and the required overlap is lowest at equal size.
    probe_df = materialize(
        _defer_frequent_elements(eligible, get_min_overlap(size, size) - 1), "seeking"
    )
    index_df = eligible.selectExpr("set AS set_b", "size AS size_b", "element")

    pair_columns = ["set_a", "set_b", "size_a", "size_b"]
    is_smaller = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    candidates = (
        probe_df.filter("NOT is_held")
        .join(index_df, "element")
        .filter(is_smaller & (size_a >= get_min_overlap(size_a, size_b)))
        .groupBy(*pair_columns, "held")
        .agg(F.count("*").alias("found"))
        .filter(F.col("found") + F.col("held") >= get_min_overlap(size_a, size_b))
    )
    candidates = materialize(candidates, "candidates")
    shared = F.col("shared")
    matches = _join_deferred_elements(candidates, probe_df).join(
        index_df.drop("size_b"), ["set_b", "element"]
    )
    return (
        candidates.select(*pair_columns, "found")
        .union(matches.select(*pair_columns, F.lit(1)))
        .groupBy(*pair_columns)
        .agg(F.sum("found").alias("shared"))
        .withColumn("jaccard", shared / (size_a + size_b - shared))
        .filter((shared >= min_shared) & (F.col("jaccard") >= min_jaccard))
    )


def _join_deferred_elements(candidates: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Join each candidate pair to the deferred elements of its first set.

    Elements are salted into buckets of bounded size to spread very large sets across tasks.
    """
    num_buckets = F.ceil(F.col("held") / _DEFERRED_PER_BUCKET)
    deferred = probe_df.filter("is_held").select(
        "set_a", "element", F.pmod(F.xxhash64("element"), num_buckets).alias("part")
    )
    salt = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        candidates.filter("held > 0")
        .withColumn("part", salt)
        .join(deferred, ["set_a", "part"])
    )


def _filter_candidate_members(members: DataFrame, min_shared: int) -> DataFrame:
    """Add set `size` and element `popularity`, dropping undersized sets and unshared elements."""
    with_size = with_group_totals(members, ["set"], "element", {"size": group_size()})
    with_size = materialize(with_size.filter(F.col("size") >= min_shared), "sized-sets")
    with_frequency = with_group_totals(
        with_size, ["element"], "set", {"popularity": group_size()}
    )
    return materialize(with_frequency.filter(F.col("popularity") > 1), "shareable")


def _defer_frequent_elements(members: DataFrame, max_deferred: Column) -> DataFrame:
    """Flag up to `max_deferred` of each set's most frequent elements, with their count in `held`.

    Ranking individual elements would put an entire set in one task. Instead, elements are grouped
    by frequency, and each group is deferred either in full or not at all.
    """
    frequency_window = Window.partitionBy("set").orderBy(F.desc("popularity"))
    cutoffs = (
        members.groupBy("set", "size", "popularity")
        .count()
        .withColumn("held", F.sum("count").over(frequency_window))
        .filter(F.col("held") <= max_deferred)
        .groupBy("set")
        .agg(F.min("popularity").alias("cutoff"), F.max("held").alias("held"))
    )
    return members.join(materialize(cutoffs, "cutoffs"), "set", "left").selectExpr(
        "set AS set_a",
        "size AS size_a",
        "element",
        "coalesce(popularity >= cutoff, false) AS is_held",
        "coalesce(held, 0) AS held",
    )
