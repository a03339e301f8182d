"""What the corpus operators share: row identity, result columns and working space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.workspace import new_scratch_path, scratch_space

BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: str | Column) -> Column:
    """Read a null text as an empty one."""
    return F.coalesce(text, F.lit(""))


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Make the session hand Python `BATCH_BYTES` at a time, unless it has a limit of its own.

    With Spark's default, ten thousand whole texts lie in each worker at once, several times over
    and outside the executor's heap.
    """
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return rows


def deduplicate_by_key(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Make `key` identify a row, as operators that compare rows with each other need.

    Rows without a key are left out, since nothing could be reported about them. Of rows that
    share one, the greatest stands for all. Only the keys are read to see whether any do.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    whole_row = F.struct("*")
    greatest = F.max_by(whole_row, F.to_json(whole_row)).alias("row")
    return rows.groupBy(key).agg(greatest).select("row.*")


def join_results(rows: DataFrame, results: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add each row's results, or nulls. They replace any columns of the same names."""
    added = [name for name in results.columns if name != key]
    return rows.drop(*added).join(results, key, "left")


def with_struct_fields(rows: DataFrame, record: Column, *names: str) -> DataFrame:
    """Add fields of a struct as columns. They replace any columns of the same names."""
    return rows.withColumns({name: record[name] for name in names})


def stored_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once and leave nothing on disk but its result.

    The result is a table in the shared folder, so it outlives any executor. Each step's shuffle
    files are released when the step has been written, and the steps' tables at the end.
    """

    @wraps(steps)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        folder = new_scratch_path(spark, steps.__name__.strip("_"))
        with scratch_space(spark), _shuffle_cleanup_enabled(spark):
            result = steps(rows, *arguments, **options)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
