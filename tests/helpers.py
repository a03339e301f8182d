"""Helpers for building test DataFrames and comparing results against DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shutterhouse.frames import create_local_df
from shutterhouse.schemas.feeds import FEEDS
from shutterhouse.schemas.operational import OPERATIONAL_TABLES
from shutterhouse.schemas.table import Table
from shutterhouse.sources.extracts import dataset_path

# Spark wraps a task's error in another exception if two plan branches share the failed stage.
JOB_FAILURE = (PySparkException, Py4JJavaError)


def day(text: str) -> date:
    """Parse an ISO date."""
    return date.fromisoformat(text)


def utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_table_df(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of `table`."""
    return create_local_df(spark, rows, table.ddl)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the sorted rows of a result, with timestamps as UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(
        zip(*(_values(table[name]) for name in columns or table.column_names))
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in (*FEEDS, *OPERATIONAL_TABLES):
            path = dataset_path(data_dir, table)
            file_pattern = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that sorted rows are equal, using a relative tolerance for floats."""
    for found, wanted in zip(actual, expected):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: str, surrogate_key: str | None = None
) -> None:
    """Assert that a result matches its reference SQL.

    The SQL omits `surrogate_key`, so its values are only checked to be unique and positive.
    """
    expected = run_sql(sql, data_dir)
    compared_cols = [name for name in actual.column_names if name != surrogate_key]
    assert sorted(compared_cols) == sorted(expected.column_names), expected.column_names
    assert_same_rows(
        collect_sorted_rows(actual, *compared_cols),
        collect_sorted_rows(expected, *compared_cols),
    )
    if surrogate_key:
        keys = actual[surrogate_key].to_pylist()
        assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)


def run_in_background(
    tasks: Mapping[Hashable, Callable[[], DataFrame]],
) -> Iterator[dict[Hashable, Future]]:
    """Run tasks concurrently in a thread pool, since small jobs mostly wait on Spark."""
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            key: pool.submit(lambda task=task: task().toArrow())
            for key, task in tasks.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config values and restore the originals on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us", "UTC"))
    return column.to_pylist()


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
