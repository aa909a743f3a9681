"""Shared job context: access to input tables, the output folder and remote services."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from math import inf
from types import TracebackType
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length
from pyspark.sql.types import StructType

from fieldlore.functions.documents import allow_duplicate_json_keys
from fieldlore.operators.audit import summarize_job_runs
from fieldlore.operators.frames import distinct_keys, repartition_by_keys
from fieldlore.operators.harvest import explode_attachments
from fieldlore.operators.patches import transform_matching_rows, upsert
from fieldlore.schemas import (
    ATTACHMENTS_TABLE,
    INPUT_SCHEMAS,
    MASTER_TABLE,
    PATCH_VALUE_COLUMNS,
    UPLOADS_TABLE,
)
from fieldlore.scratch import new_scratch_path
from fieldlore.session import get_shuffle_partitions, run_concurrently
from fieldlore.settings import Settings
from fieldlore.sources.fetch import (
    fetch_files,
    fetch_json_by_key,
    get_recorded_documents,
)
from fieldlore.sources.files import read_json, write_csv, write_json
from fieldlore.sources.folders import Folder
from fieldlore.sources.sheets import ParsedWorkbooks
from fieldlore.sources.store import Load, TableStore
from fieldlore.sources.tables import read_table, table_path

# Spark's default input split size for a large scan.
SPLIT_BYTES = 128 << 20
# Broadcast threshold for the requested URLs, so that files are filtered within the scan tasks.
URL_LIST_BYTES = 64 << 20
# For a smaller master, most patches are small enough to be broadcast anyway.
MIN_BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class Downloads:
    """A file table (``download_url``, ``file_bytes``), its size and the requested URLs.

    If ``wanted`` is None, all files are selected. The file contents of a large table are never
    shuffled for parsing.
    """

    files: DataFrame
    wanted: DataFrame | None = None
    table_bytes: float = inf

    @cached_property
    def _is_short_list(self) -> bool:
        (size_bytes,) = self.wanted.agg(
            F.sum(octet_length("download_url") + 64)
        ).first()
        return (size_bytes or 0) <= URL_LIST_BYTES

    def picked(self) -> DataFrame:
        """Return the available files that match the requested URLs."""
        if self.wanted is None:
            return self.files
        urls_df = broadcast(self.wanted) if self._is_short_list else self.wanted
        return self.files.join(urls_df, "download_url", "left_semi")

    def unpack(self, read: Callable[..., ParsedWorkbooks]) -> ParsedWorkbooks:
        """Parse the requested workbooks.

        If the URL list is too large to broadcast, filter the parsed rows instead of the files.
        """
        if self.wanted is not None and not self._is_short_list:
            return read(self.files, self.wanted)
        files_df = self.picked()
        has_enough_splits = (
            self.table_bytes
            >= get_shuffle_partitions(files_df.sparkSession) * SPLIT_BYTES
        )
        return read(
            files_df
            if has_enough_splits
            else repartition_by_keys(files_df, "download_url")
        )


class Workspace:
    """Read access to tables, preferring the output of earlier jobs over the input folder."""

    def __init__(self, spark: SparkSession, input_dir: str, settings: Settings):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self.store = (
            TableStore(spark, settings.output_dir) if settings.output_dir else None
        )

    def is_stored(self, table: str) -> bool:
        """Return whether the table exists in the output folder."""
        return self.store is not None and self.store.version(table) > 0

    def size(self, table: str) -> int:
        """Return the total size of a table's files in bytes."""
        if self.is_stored(table):
            return self.store.size(table)
        return Folder(self.spark, table_path(self.input_dir, table)).size()

    def master_buckets(self, min_bytes: int) -> int | None:
        """Return the bucket count to use for the master, or None to keep its current layout.

        A configured count takes precedence. Otherwise, a master of at least ``min_bytes`` gets one
        bucket per shuffle partition. If it is already bucketed, that threshold applies per bucket.
        """
        if self.settings.buckets is not None:
            return self.settings.buckets
        size_bytes = self.size(MASTER_TABLE)
        num_partitions = get_shuffle_partitions(self.spark)
        if self.is_stored(MASTER_TABLE) and self.store.load(MASTER_TABLE).buckets:
            min_bytes *= num_partitions
        return num_partitions if size_bytes >= min_bytes else None

    def __getitem__(self, table: str) -> DataFrame:
        if self.is_stored(table):
            return self.store.read(table)
        if table == ATTACHMENTS_TABLE:
            return explode_attachments(self["catalog_views"], self.settings.host)
        return read_table(self.spark, self.input_dir, table)

    def documents(self, endpoint: str, requests_df: DataFrame) -> DataFrame:
        """Return ``requested_id`` and ``body`` for each requested id that has a portal response."""
        settings = self.settings
        if settings.transport is None:
            return get_recorded_documents(self["api_documents"], endpoint, requests_df)
        return fetch_json_by_key(
            requests_df, settings.host, endpoint, settings.transport, **settings.limits
        )

    def downloads(
        self, requests_df: DataFrame, url_column: str, host: str | None = None
    ) -> Downloads:
        """Fetch the requested files if a transport is configured; otherwise use recorded files.

        Pass ``host`` if all URLs share one, to avoid reading files from other hosts.
        """
        settings = self.settings
        urls_df = distinct_keys(
            requests_df.select(col(url_column).alias("download_url")), "download_url"
        )
        if host == settings.form_host and self.is_stored(UPLOADS_TABLE):
            return Downloads(self[UPLOADS_TABLE], urls_df, self.size(UPLOADS_TABLE))
        if settings.transport is not None:
            fetched_df = fetch_files(
                urls_df, "download_url", settings.transport, **settings.limits
            )
            return Downloads(fetched_df.drop("error"))
        return Downloads(
            self.recorded_files(host), urls_df, self.size("downloaded_files")
        )

    def recorded_files(self, host: str | None = None) -> DataFrame:
        """Return ``download_url`` and ``file_bytes`` of recorded files, optionally for one host."""
        files_df = self["downloaded_files"].drop("fetched_at")
        return (
            files_df.where(col("download_url").startswith(f"https://{host}/"))
            if host
            else files_df
        )


class Job(Workspace):
    """A writable workspace that records a failure notice if its ``with`` block raises."""

    def __init__(
        self, name: str, spark: SparkSession, input_dir: str, settings: Settings
    ):
        super().__init__(spark, input_dir, settings)
        root = settings.output_dir or new_scratch_path(spark)
        write_id = f"{settings.run_id}/{name}" if settings.resumable else None
        self.name = name
        self.store = TableStore(
            spark, root, name, settings.run_id, write_id, settings.check_load
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if not isinstance(error, Exception):
            return
        run_id = self.settings.run_id
        notice = {
            "run_id": run_id,
            "job_name": self.name,
            "subject": f"FAILED: {self.name}",
            "message": f"{kind.__name__}: {error}",
        }
        try:
            notices_folder = Folder(self.spark, f"{self.store.root}/failure_notices")
            notices_folder.create_json(
                f"{run_id}-{self.name}-{uuid.uuid4().hex[:8]}.json", notice
            )
        except Exception as write_error:
            error.add_note(f"the failure notice could not be written: {write_error}")

    def together(self, *writes: Callable[[], Any]) -> list[Any]:
        """Run independent writes concurrently."""
        return run_concurrently(self.spark, *writes)

    def save(self, table: str, df: DataFrame, **options: Any) -> DataFrame:
        """Overwrite a stored table and read it back."""
        return self.store.read(table, self.store.replace(table, df, **options))

    def save_csv(self, name: str, df: DataFrame, **options: Any) -> Load:
        """Overwrite a CSV export."""
        return self.store.export(name, df, write_csv, **options)

    def save_json(self, name: str, df: DataFrame, **options: Any) -> Load:
        """Overwrite a JSON export."""
        return self.store.export(name, df, write_json, **options)

    @cached_property
    def buckets(self) -> int | None:
        """The master's configured bucket count, falling back to its current one."""
        if self.settings.buckets is None and self.is_stored(MASTER_TABLE):
            return self.store.load(MASTER_TABLE).buckets
        return self.settings.buckets or None

    def master(self) -> DataFrame:
        """Return the master, partitioned to match its target bucketing.

        Spark skips the shuffle if the stored table is already bucketed that way.
        """
        return (
            self[MASTER_TABLE].repartition(self.buckets, "columnid")
            if self.buckets
            else self[MASTER_TABLE]
        )

    def changed_master(
        self, keys: DataFrame, count: int, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``master()`` with the rows matching ``keys`` transformed, shuffling few others.

        ``count`` is the number of keys.
        """
        master_df = self.master()
        return (
            transform(master_df)
            if self.buckets
            else transform_matching_rows(master_df, keys, count, transform)
        )

    def save_master(self, rows: DataFrame, **counts: int | None) -> DataFrame:
        """Overwrite the master with rows derived from ``master()`` and read it back."""
        return self.save(
            MASTER_TABLE, rows, row_key="columnid", buckets=self.buckets, **counts
        )

    def _master_is_laid_out(self) -> bool:
        return (
            self.is_stored(MASTER_TABLE)
            and self.store.load(MASTER_TABLE).buckets == self.buckets
        )

    def patch_master(
        self, patch: DataFrame, insert: bool = False, **counts: int
    ) -> DataFrame:
        """Merge a patch with one row per field into the master, and return the stored master.

        If the patch only updates ``PATCH_VALUE_COLUMNS`` of a stored master, only the patch is
        written. Such patches are padded to the same schema, so readers merge them in one join.
        Otherwise, given ``source_count``, an update shuffles little more than the rows it changes.
        """
        patch_columns = ("columnid", *PATCH_VALUE_COLUMNS)
        if (
            not insert
            and set(patch.columns) <= set(patch_columns)
            and self._master_is_laid_out()
        ):
            master_schema = StructType.fromDDL(INPUT_SCHEMAS[MASTER_TABLE])
            padded_df = patch.to(
                StructType([master_schema[name] for name in patch_columns])
            )
            load = self.store.patch(
                MASTER_TABLE, padded_df, "columnid", self.store.write_id, insert=False
            )
            return self.store.read(MASTER_TABLE, load)
        merge = partial(upsert, patch=patch, insert=insert, tell_change=True)
        if insert or "source_count" not in counts:
            return self.save_master(merge(self.master()), **counts)
        merged_df = self.changed_master(
            patch.select("columnid"), counts["source_count"], merge
        )
        return self.save_master(merged_df, **counts)

    def patch_master_through_json(self, name: str, patch: DataFrame) -> DataFrame:
        """Export a patch as sparse JSON and merge exactly what was exported, if anything."""
        export = self.save_json(name, patch)
        if not export.written_count:
            return self[MASTER_TABLE]
        exported_df = read_json(self.spark, self.store.path(export), patch.schema)
        return self.patch_master(exported_df, source_count=export.written_count)

    def report_status(self) -> Load:
        """Write a status message for each job in this run, with one line per load."""
        loads_df = self.store.load_log().where(col("run_id") == self.settings.run_id)
        return self.save_json(
            "job_status", summarize_job_runs(loads_df, self.settings.host)
        )
