"""Scratch space on shared storage that is visible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shutterhouse.errors import ShutterhouseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset. That session gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise ShutterhouseError(
                f"Set {CHECKPOINT_SETTING} to a folder all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="shutterhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch space, or else in the checkpoint directory."""
    return f"{_scratch_folder.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write intermediate results to a new scratch directory and delete it on exit.

    Loads use this so that daily runs and streams do not accumulate temporary files. Any data
    needed afterwards must be written to a table before the context exits.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(
    df: DataFrame, prefix: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a scratch path as Parquet and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. Downstream steps also get column
    pruning and accurate size statistics, which Spark uses to choose broadcast joins. The result
    belongs to the `reader` session, which defaults to the session of `df`.
    """
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, prefix: str, *metrics: Column) -> tuple:
    """Return the materialized DataFrame followed by the metric values observed during the write."""
    observation = Observation()
    aliased_metrics = (metric.alias(f"figure_{i}") for i, metric in enumerate(metrics))
    materialized_df = materialize(df.observe(observation, *aliased_metrics), prefix)
    return materialized_df, *(
        observation.get[f"figure_{i}"] for i in range(len(metrics))
    )
