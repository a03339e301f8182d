"""Generate surrogate keys without a single-partition global sort.

Both strategies depend only on row values, so task retries and reruns produce the same keys.
`assign_sparse_keys` needs one shuffle and leaves gaps, like a database sequence.
`assign_sequential_keys` needs a range sort and produces consecutive keys in a given order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.frames import create_local_df
from shutterhouse.workspace import materialize

SURROGATE_KEY = "id"

# Keys are assigned in independent hash buckets, enough to spread evenly across any cluster.
NUM_KEY_BUCKETS = 1 << 18


def highest(df: DataFrame, column: str, known: int | None = None) -> int:
    """Return the maximum of a column, or 0. If `known` is given, return it without a scan."""
    return (df.agg(F.max(column)).first()[0] or 0) if known is None else known


def assign_sparse_keys(
    df: DataFrame, natural_key: Sequence[str], above: int
) -> DataFrame:
    """Assign a distinct `id` greater than `above` to rows that are unique on `natural_key`.

    Each bucket uses every `NUM_KEY_BUCKETS`-th id, so buckets are numbered independently.
    Bucketing hashes the full natural key, so a frequent owner or tag cannot cause skew.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(NUM_KEY_BUCKETS))
    index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(SURROGATE_KEY, index * NUM_KEY_BUCKETS + bucket + (above + 1))


def assign_sequential_keys(
    df: DataFrame, order_by: Sequence[str | Column], above: int = 0
) -> DataFrame:
    """Add a consecutive `id` from `above + 1`, ordered by `order_by`, which must be unique."""
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    return number_rows(partitioned, ["_range"], SURROGATE_KEY, above).drop("_range")


def number_rows(
    df: DataFrame, block_columns: Sequence[str], name: str, above: int = 0
) -> DataFrame:
    """Number rows consecutively across blocks, preserving the row order within each block.

    A block is a contiguous run of rows within one task, such as a range partition or a file split.
    Blocks are ordered by `block_columns`. Only one row per block is collected and broadcast, which
    is no larger than the list of partitions or splits that Spark already tracks for the job.
    """
    indexed = materialize(
        df.withColumn("_place", F.monotonically_increasing_id()), "numbered"
    )
    block_stats = (
        indexed.groupBy(*block_columns).agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = []
    for *block_values, first_index, size in sorted(block_stats):
        offsets.append((*block_values, above + 1 - first_index))
        above += size
    block_ddl = ", ".join(
        " ".join(column) for column in indexed.select(*block_columns).dtypes
    )
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{block_ddl}, _shift bigint"
    )
    return indexed.join(F.broadcast(offsets_df), list(block_columns)).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(name)
    )
