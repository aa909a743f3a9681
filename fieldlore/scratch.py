"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several actions, or by a loop iteration, is written as Parquet and read back.
This truncates its lineage, tolerates executor loss and gives the optimizer accurate sizes.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fieldlore.session import is_local
from fieldlore.sources.folders import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)
_root_lock = threading.Lock()


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the scratch root for local sessions, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="fieldlore-", ignore_cleanup_errors=True)


def _get_shared_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or spark.sparkContext.getCheckpointDir():
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _root_lock:
        return _get_local_root().name


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint folder."""
    path = f"{_get_shared_root(spark).rstrip('/')}/fieldlore-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames returned by jobs may read those folders, so consume them inside the block.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            Folder(spark, path).delete()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection.

    Use this for a series of large steps that each write their result and never reuse a shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table, with the row count and metrics observed on write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], None], **metrics: Column
) -> dict[str, Any]:
    """Run ``write`` on ``df`` and return the observed metrics, with the row count as ``rows``."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    write(df.observe(observation, expr("count(1) AS rows"), *metric_columns))
    return observation.get


def write_snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Write ``df`` to scratch and collect its metrics in the same pass."""
    path = new_scratch_path(df.sparkSession)
    observed = write_with_metrics(
        df, lambda output_df: output_df.write.parquet(path), **metrics
    )
    return Snapshot(
        df.sparkSession.read.schema(df.schema).parquet(path),
        observed.pop("rows"),
        observed,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch and read it back."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
