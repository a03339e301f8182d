"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based rank in `place` after the group columns.

    Spark also applies the `row_number` filter within each task before the shuffle, so even a very
    large group shuffles at most `n` rows per task.
    """
    rank = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .alias("place")
    )
    return df.select(*group_by, rank, *df.drop(*group_by).columns).filter(
        F.col("place") <= n
    )
