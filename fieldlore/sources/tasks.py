"""Utilities for the few steps that run Python inside Spark tasks.

Task code is pickled by value, so executors need PyArrow but not this package.
"""

import os
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlore.session import is_local
from fieldlore.sources.folders import Folder

Record = dict[str, Any]

MAX_CHUNK_BYTES = 4 << 20

_ROWS_PER_BATCH = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions and classes to executors by value instead of by reference."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the byte size of Arrow batches sent to Python, regardless of row width."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(MAX_CHUNK_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def _arrow_to_pylist(array: pa.Array) -> list:
    """Convert like ``to_pylist``, but column-wise to avoid creating an Arrow scalar per integer."""
    dtype = array.type
    if array.null_count == len(array):
        return [None] * len(array)
    is_struct = pa.types.is_struct(dtype) and dtype.num_fields > 0
    if not (is_struct or pa.types.is_list(dtype) or pa.types.is_integer(dtype)):
        return array.to_pylist()
    if array.null_count:
        non_null_values = iter(_arrow_to_pylist(array.drop_null()))
        valid_mask = array.is_valid().to_numpy(False)
        return [
            next(non_null_values) if is_valid else None
            for is_valid in valid_mask.tolist()
        ]
    if is_struct:
        names = [field.name for field in dtype]
        return [
            dict(zip(names, row))
            for row in zip(*map(_arrow_to_pylist, array.flatten()))
        ]
    if pa.types.is_list(dtype):
        items = _arrow_to_pylist(array.flatten())
        offsets = array.offsets.to_numpy()
        return [
            items[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    return array.to_numpy().tolist()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Yield rows, converting in small slices because Python objects use far more memory."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from _arrow_to_pylist(
                batch.slice(start, _ROWS_PER_BATCH).to_struct_array()
            )


def map_records(
    df: DataFrame,
    work: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
    batch_rows: int = 64,
) -> DataFrame:
    """Apply ``work`` to an iterator over each partition's rows, using ``mapInArrow``.

    Output batches hold ``batch_rows`` rows, kept small because one row may contain an entire file.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[Record] = []
        for record in work(_records(batches)):
            buffer.append(record)
            if len(buffer) >= batch_rows:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def throttle(requests: Iterable, num_tasks: int, total_rate: float | None) -> Iterator:
    """Rate-limit this task to its share of ``total_rate`` requests per second, if a rate is set.

    Task start times are staggered to avoid an initial burst of requests.
    """
    if not total_rate:
        yield from requests
        return
    next_request_at = (
        time.monotonic() + TaskContext.get().partitionId() % num_tasks / total_rate
    )
    for request in requests:
        time.sleep(max(0.0, next_request_at - time.monotonic()))
        next_request_at = time.monotonic() + num_tasks / total_rate
        yield request


def resolve_task_folder(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to access a folder.

    On a cluster, a path without a scheme that resolves to local disk is rejected, because each
    executor would write to its own disk. Paths under the checkpoint or warehouse directory are
    exempt. Use an explicit ``file:`` prefix for a path that is mounted on every node.
    """
    uri = Folder(spark, folder).uri
    if (
        is_local(spark)
        or not uri.startswith("file:")
        or str(folder).startswith("file:")
    ):
        return uri
    shared_roots = (
        spark.conf.get(f"spark.{key}.dir", None)
        for key in ("checkpoint", "sql.warehouse")
    )
    if any(
        f"{uri}/".startswith(f"{Folder(spark, root).uri}/")
        for root in shared_roots
        if root
    ):
        return uri
    raise ValueError(
        f"{folder} is on this machine's disk; name a folder that executors share"
    )


def locate(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """Return a file's Arrow file system and path, given a folder from ``resolve_task_folder``."""
    if folder.startswith("file:") or ":/" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(
            f"{folder.removeprefix('file:')}/{name}"
        )
    filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return filesystem, f"{root}/{name}"


@contextmanager
def creating_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream for an atomic file write, so retried or failed tasks are safe."""
    filesystem, path = locate(folder, name)
    parent = path.rpartition("/")[0]
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(staging_path, path)


def put_file(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically from a task, using ``creating_file``."""
    with creating_file(folder, name) as stream:
        stream.write(content)


def file_exists(folder: str, name: str) -> bool:
    """Check from a task whether the file exists."""
    filesystem, path = locate(folder, name)
    return filesystem.get_file_info(path).is_file


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file as an input stream from a task."""
    filesystem, path = locate(folder, name)
    return filesystem.open_input_stream(path, compression=None)


def get_file(folder: str, name: str) -> bytes:
    """Read an entire file from a task."""
    with open_file(folder, name) as stream:
        return stream.read()


pickle_module_by_value(__name__)
