"""Stage intermediate results in the cluster's shared checkpoint directory.

A staged result survives executor loss, truncates the lineage, and gives the optimizer accurate
size statistics for choosing between a broadcast join and a shuffle join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tvmeasure.sources import files

_active_staging_dirs: ContextVar[list[str] | None] = ContextVar(
    "staged_in_block", default=None
)
_scratch_root_lock = Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="tvmeasure-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _scratch_root_lock:
        return Path(_get_local_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/tvmeasure/{prefix}-{uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path, registered for cleanup if inside :func:`temporary_stages`."""
    staging_dir = new_scratch_path(spark, "stage")
    staging_dirs = _active_staging_dirs.get()
    if staging_dirs is not None:
        staging_dirs.append(staging_dir)
    return staging_dir


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet in the scratch directory and read it back."""
    staging_dir = new_staging_path(df.sparkSession)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        staging_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the staging directories created inside the block on exit.

    DataFrames built inside the block must be written or collected before it exits.
    """
    staging_dirs: list[str] = []
    token = _active_staging_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _active_staging_dirs.reset(token)
        for staging_dir in staging_dirs:
            fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
            fs.delete(hadoop_path, True)
