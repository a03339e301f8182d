"""Helpers for building DataFrames and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(ddl)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from tuples. Reading it does not require a Python worker."""
    if not rows:
        return create_empty_df(spark, ddl)
    schema = StructType.fromDDL(ddl)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
