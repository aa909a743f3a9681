"""Versioned output table storage with atomic commits.

Plain Parquet has no transactions, so writes never modify existing files. Each write goes to a new
folder, ``<table>/<version>-<token>``, and is committed by creating its load record at
``load_records/<table>/<version>.json``. Readers use the latest record, so they never see a partial
write, and every committed write has exactly one record. Each table has one writer at a time.

A job or stream that changes only a few rows of a large table writes just a change set, which is
merged on read into the latest full snapshot.
"""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from fieldlore.operators.frames import create_empty_df
from fieldlore.operators.patches import CHANGE_COLUMN, DELETED_COLUMN, apply_changes
from fieldlore.schemas import INPUT_SCHEMAS
from fieldlore.scratch import write_with_metrics
from fieldlore.sources.buckets import (
    bucket_id_expr,
    read_buckets,
    read_parquet,
    write_parquet,
)
from fieldlore.sources.folders import Folder

log = logging.getLogger(__name__)

# Compact the table into a full snapshot after this many change sets to keep reads cheap.
CHANGES_PER_REWRITE = 16


class EmptyTableError(ValueError):
    """Raised when a table that must have rows is empty. The stored table is left unchanged."""


@dataclass
class Load:
    """Metadata for one write: the ``load_log`` columns, then the fields needed to read it back."""

    job_name: str
    run_id: int
    target_id: str
    target_name: str
    row_key: str = ""
    source_count: int | None = None
    written_count: int | None = None
    stored_count: int | None = None
    load_no: int | None = None
    finished_at: str | None = None

    error_count: int | None = None
    version: int = 1
    write_id: str | None = None
    folder: str = ""
    schema: dict | None = None
    buckets: int | None = None
    # Change sets only: their schema, whether they may insert new keys, and the folders of the
    # base snapshot and preceding change sets.
    change_schema: str | None = None
    inserts: bool = True
    earlier_folders: list[str] = field(default_factory=list)


class TableStore:
    """Reads and writes the tables under a root folder for a single job run.

    A write may have a ``write_id``, passed in or inherited from the store. The write is skipped if
    the table's latest write has the same ID, making job restarts and batch replays idempotent.
    ``check_load`` is called with each record before commit and can abort the write by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        job_name: str = "",
        run_id: int = 0,
        write_id: str | None = None,
        check_load: Callable[[Load], None] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.job_name = job_name
        self.run_id = run_id
        self.write_id = write_id
        self._records = Folder(spark, f"{self.root}/load_records")
        self._check_load = check_load

    def version(self, table: str) -> int:
        """Return the table's latest version, or 0 if it has none. Older versions may be missing."""
        digits, latest_version = 6, 0
        while name := self._records.last_name(f"{table}/{'[0-9]' * digits}*.json"):
            if (latest_version := int(name.removesuffix(".json"))) != 10**digits - 1:
                break
            digits += 1
        return latest_version

    def load(self, table: str, version: int | None = None) -> Load:
        """Return the load record for the given table version, defaulting to the latest."""
        version = version or self.version(table)
        if not version:
            raise FileNotFoundError(f"no table {table} is stored in {self.root}")
        return Load(**self._records.read_json(f"{table}/{version:06d}.json"))

    def path(self, load: Load) -> str:
        """Return the path to a write's data files."""
        return f"{self.root}/{load.folder}"

    def size(self, table: str) -> int:
        """Return the size in bytes of the table's latest full snapshot."""
        return Folder(self.spark, self._whole_version(self.load(table))).size()

    def load_log(self) -> DataFrame:
        """Return the records of all committed writes, using the ``load_log`` schema."""
        schema = StructType.fromDDL(INPUT_SCHEMAS["load_log"])
        if not self._records.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.json(
            self._records.path, schema, recursiveFileLookup=True
        )

    def read(self, table: str, load: Load | None = None) -> DataFrame:
        """Read a Parquet table as of the given load, defaulting to the latest."""
        load = load or self.load(table)
        if load.schema is None:
            raise ValueError(
                f"{table} is an export, whose files are in {self.path(load)}"
            )
        snapshot_path = self._whole_version(load)
        schema = StructType.fromJson(load.schema)
        snapshot_df = read_parquet(
            self.spark, snapshot_path, schema, load.row_key, load.buckets
        )
        return self._with_changes(snapshot_df, load)

    def read_around(self, table: str, keys: DataFrame) -> DataFrame:
        """Read the buckets that contain ``keys``, returning a superset of the matching rows.

        With bucket pruning, looking up a few keys scans a few buckets regardless of table size.
        """
        load = self.load(table)
        if not load.buckets:
            return self.read(table, load)
        bucket_expr = bucket_id_expr(load.row_key.split(","), load.buckets)
        bucket_ids = [
            bucket_id for (bucket_id,) in keys.select(bucket_expr).distinct().collect()
        ]
        if 2 * len(bucket_ids) > load.buckets:
            return self.read(table, load)
        schema = StructType.fromJson(load.schema)
        snapshot_df = read_buckets(
            self.spark, self._whole_version(load), schema, bucket_ids
        )
        return self._with_changes(snapshot_df, load).where(bucket_expr.isin(bucket_ids))

    def _whole_version(self, load: Load) -> str:
        return f"{self.root}/{(*load.earlier_folders, load.folder)[0]}"

    def _with_changes(self, rows: DataFrame, load: Load) -> DataFrame:
        _, *change_paths = [
            f"{self.root}/{name}" for name in (*load.earlier_folders, load.folder)
        ]
        change_dfs = [
            self.spark.read.schema(load.change_schema).parquet(path)
            for path in change_paths
        ]
        keys = load.row_key.split(",")
        return (
            apply_changes(rows, change_dfs, keys, load.inserts) if change_dfs else rows
        )

    def has_written(self, table: str) -> bool:
        """Return whether the latest write has the store's ``write_id``, so a repeat is skipped."""
        return self._already_written(table, self.write_id) is not None

    def _already_written(self, table: str, write_id: str | None) -> Load | None:
        latest_load = self.load(table) if write_id and self.version(table) else None
        return latest_load if latest_load and latest_load.write_id == write_id else None

    @contextmanager
    def new_version(self, table: str, write_id: str | None = None) -> Iterator[Load]:
        """Yield a load record pointing to a new folder, and commit it if the block succeeds."""
        version = self.version(table) + 1
        folder = f"{table}/{version:06d}-{uuid.uuid4().hex[:8]}"
        load = Load(
            self.job_name, self.run_id, table, table, version=version, folder=folder
        )
        load.write_id = write_id or self.write_id
        yield load
        if load.source_count is None:
            load.source_count = load.written_count
        load.load_no, load.finished_at = time.time_ns(), datetime.now(UTC).isoformat()
        if self._check_load:
            self._check_load(load)
        self._records.create_json(f"{table}/{version:06d}.json", asdict(load))
        log.info("%s wrote %s rows to %s", self.job_name, load.written_count, folder)

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        allow_empty: bool = True,
        row_key: str = "",
        buckets: int | None = None,
        source_count: int | None = None,
        written_count: int | None = None,
        write_id: str | None = None,
    ) -> Load:
        """Replace a Parquet table with ``df``, bucketed by ``row_key`` if ``buckets`` is set.

        Counts that are not provided are collected during the write. If ``df`` comes from
        ``upsert(..., tell_change=True)``, only inserted and updated rows count as written.
        """
        if existing_load := self._already_written(table, write_id or self.write_id):
            return existing_load
        with self.new_version(table, write_id) as load:
            counts = write_with_metrics(
                df,
                lambda out: write_parquet(
                    out.drop(CHANGE_COLUMN), self.path(load), row_key, buckets
                ),
                written=count(CHANGE_COLUMN if CHANGE_COLUMN in df.columns else "*"),
            )
            if not counts["rows"] and not allow_empty:
                raise EmptyTableError(f"refusing to replace {table} by an empty table")
            load.schema = df.drop(CHANGE_COLUMN).schema.toNullable().jsonValue()
            load.row_key, load.buckets = row_key, buckets
            load.source_count, load.stored_count = source_count, counts["rows"]
            load.written_count = (
                counts["written"] if written_count is None else written_count
            )
        return load

    def merge(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        write_id: str,
        buckets: int | None = None,
    ) -> Load:
        """Upsert ``rows``, replacing all stored rows with matching keys.

        A row with ``DELETED_COLUMN`` set to true is a tombstone that deletes its key. The table is
        created if missing. Full rewrites use ``buckets`` if set, or else the existing bucket count.
        """
        changes_df = (
            rows
            if DELETED_COLUMN in rows.columns
            else rows.withColumn(DELETED_COLUMN, lit(False))
        )
        if self.version(table):
            return self._add_changes(table, changes_df, keys, write_id, True, buckets)
        return self.rewrite(
            table, changes_df.where(~col(DELETED_COLUMN)), keys, buckets, write_id
        )

    def patch(
        self,
        table: str,
        patch: DataFrame,
        key: str,
        write_id: str | None,
        insert: bool = True,
    ) -> Load:
        """Merge a sparse patch (one row per key) into a stored table, with ``upsert`` semantics."""
        return self._add_changes(table, patch, [key], write_id, insert, None)

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        buckets: int | None,
        write_id: str | None = None,
        **counts: int,
    ) -> Load:
        """Replace a table with ``rows``, first repartitioning them to match ``buckets`` if set."""
        partitioned_df = (rows.repartition(buckets, *keys) if buckets else rows).drop(
            DELETED_COLUMN
        )
        options = {"row_key": ",".join(keys), "buckets": buckets, "write_id": write_id}
        return self.replace(table, partitioned_df, **options, **counts)

    def _add_changes(
        self,
        table: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        write_id: str | None,
        insert: bool,
        new_buckets: int | None,
    ) -> Load:
        if existing_load := self._already_written(table, write_id or self.write_id):
            return existing_load
        latest_load = self.load(table)
        row_key = ",".join(keys)
        schema = changes_df.schema.toNullable().toDDL()
        num_change_sets = len(latest_load.earlier_folders)
        buckets = latest_load.buckets if latest_load.row_key == row_key else None
        is_compatible = (
            latest_load.row_key,
            latest_load.change_schema,
            latest_load.inserts,
        ) == (row_key, schema, insert)
        if num_change_sets >= CHANGES_PER_REWRITE or (
            num_change_sets and not is_compatible
        ):
            merged_df = apply_changes(
                self.read(table, latest_load), [changes_df], keys, insert
            )
            buckets = new_buckets or buckets
            change_count = changes_df.count()
            return self.rewrite(
                table, merged_df, keys, buckets, write_id, written_count=change_count
            )
        with self.new_version(table, write_id) as load:
            path = self.path(load)
            load.written_count = write_with_metrics(
                changes_df, lambda out: out.write.parquet(path)
            )["rows"]
            load.schema, load.row_key, load.buckets = (
                latest_load.schema,
                row_key,
                buckets,
            )
            load.change_schema, load.inserts = schema, insert
            load.earlier_folders = [*latest_load.earlier_folders, latest_load.folder]
        return load

    def export(
        self, name: str, df: DataFrame, writer: Callable[..., int], **options: Any
    ) -> Load:
        """Replace a file export, such as a CSV report, using ``writer(df, path, **options)``."""
        if existing_load := self._already_written(name, self.write_id):
            return existing_load
        with self.new_version(name) as load:
            load.written_count = load.stored_count = writer(
                df, self.path(load), **options
            )
        return load
