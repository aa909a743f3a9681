"""Jobs that import tables from the portal and the form service, and write changes back.

An imported table is saved to the output directory, where it overrides the input table of the
same name for all subsequent jobs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fieldlore.functions.text import is_not_blank
from fieldlore.operators import submissions
from fieldlore.operators.frames import conform_to_schema, fill_blanks, union_all
from fieldlore.operators.harvest import summarize_view_hits
from fieldlore.operators.patches import diff_rows, keyless_patches
from fieldlore.plans.workspace import Job
from fieldlore.schemas import (
    INPUT_SCHEMAS,
    MASTER_TABLE,
    PATCH_VALUE_COLUMNS,
    PUBLIC_TABLE,
    UPLOADS_TABLE,
)
from fieldlore.scratch import materialize, write_with_metrics, write_snapshot
from fieldlore.session import get_shuffle_partitions
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.sources import feeds
from fieldlore.sources.fetch import fetch_files
from fieldlore.sources.remote_tables import scan_paged_table, write_batched
from fieldlore.sources.store import EmptyTableError
from fieldlore.sources.transport import (
    DELETE_CELL,
    HttpTransport,
    TableService,
    Transport,
)


def _stage_feed_pages(
    job: Job, name: str, feed: str, download: Callable[..., int]
) -> str:
    """Return the directory holding a feed's pages, downloading them first if ``feed`` is a URL."""
    if "{page}" not in feed:
        return feed
    connections = job.settings.connections or get_shuffle_partitions(job.spark)
    live_feed = feeds.Feed(
        feed, _get_transport(job), connections, job.settings.requests_per_second
    )
    with job.store.new_version(name) as load:
        load.written_count = download(job.spark, live_feed, job.store.path(load))
    return job.store.path(load)


def _get_transport(job: Job) -> Transport:
    return job.settings.transport or HttpTransport()


def _store_responses(job: Job, feed: str, total_url: str, total_key: str) -> DataFrame:
    if "{page}" in feed and not total_url:
        raise ValueError(
            "a live feed needs the total_url, to tell whether it was read completely"
        )
    download = partial(
        feeds.download_submissions, total_url=total_url, total_key=total_key
    )
    raw_responses = feeds.scan_submissions(
        job.spark, _stage_feed_pages(job, "response_pages", feed, download)
    )
    responses = raw_responses.withColumn("received_at", lit(job.settings.run_time))
    return job.save(
        "form_responses", conform_to_schema(responses, INPUT_SCHEMAS["form_responses"])
    )


def import_catalog(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, *, feed: str
) -> DataFrame:
    """Save the full catalog feed as ``catalog_views`` and return a summary of each view.

    ``feed`` is a directory of downloaded pages, or a URL with ``{page}`` for the page number.
    """
    with Job("import_catalog", spark, input_dir, settings) as job:
        pages_dir = _stage_feed_pages(
            job, "catalog_pages", feed, feeds.download_catalog
        )
        hits = feeds.scan_catalog(spark, pages_dir)
        return summarize_view_hits(job.save("catalog_views", hits, allow_empty=False))


def import_responses(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    feed: str,
    total_url: str = "",
    total_key: str = "total",
) -> DataFrame:
    """Save the full form feed as ``form_responses`` and return a summary of each response.

    ``feed`` has the same format as in ``import_catalog``. A URL also requires ``total_url``, which
    must return a JSON object with the service's response count under ``total_key``; nothing is
    saved if fewer responses are read. ``received_at`` is set to the run time.
    """
    with Job("import_responses", spark, input_dir, settings) as job:
        return submissions.count_answers(
            _store_responses(job, feed, total_url, total_key)
        )


def import_uploads(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    feed: str,
    total_url: str = "",
    total_key: str = "total",
) -> DataFrame:
    """Import all responses as ``import_responses`` does, and download the files they reference.

    Each file is requested once, and a failed download does not stop the job. Later jobs on the
    same output directory read the downloaded files. Returns each file with its size and checksum.
    """
    with Job("import_uploads", spark, input_dir, settings) as job:
        responses = _store_responses(job, feed, total_url, total_key)
        files = materialize(
            submissions.get_submission_files(responses, settings.form_host)
        )
        fetched = fetch_files(
            files, "download_url", _get_transport(job), **settings.limits
        )
        landed_files, _ = job.together(
            lambda: job.save(UPLOADS_TABLE, fetched.drop("error")),
            lambda: job.save("failed_uploads", fetched.drop("file_bytes").dropna()),
        )
        file_summary = materialize(
            submissions.summarize_landed_files(files, landed_files)
        )
        job.save_json("imported_files", file_summary)
        return file_summary


def import_table(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    service: TableService,
    table: str = MASTER_TABLE,
    key: str = "columnid",
) -> DataFrame:
    """Read a remote table in pages ordered by ``key`` and save it as an input table."""
    with Job("import_table", spark, input_dir, settings) as job:
        schema = INPUT_SCHEMAS[table]
        remote_df = scan_paged_table(spark, service, schema, key, **settings.limits)
        return job.save(table, remote_df.drop("page_no"), allow_empty=False)


def _record_receipts(
    job: Job,
    table: str,
    service: TableService,
    receipts: DataFrame,
    key: str,
    source_count: int,
) -> None:
    """Save a remote write's receipts under a load record with the counts the service reported.

    If the service did not accept every row, also record the remote row count for auditing.
    """
    with job.store.new_version(f"remote_{table}") as load:
        metrics = write_with_metrics(
            receipts,
            lambda df: df.write.json(job.store.path(load)),
            accepted=expr("zeroifnull(sum(created_count + updated_count))"),
            errors=expr("zeroifnull(sum(error_count))"),
        )
        load.row_key, load.source_count = key, source_count
        load.written_count, load.error_count = metrics["accepted"], metrics["errors"]
        if load.error_count or load.written_count != source_count:
            load.stored_count = service.count({})


def post_patches(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    service: TableService,
    batch_size: int = 1_000,
    pause_seconds: float = 0.25,
) -> DataFrame:
    """Send the queued patches to a remote master table and return result counts per source job.

    Duplicate patches are sent once. Patches without a key are not sent and count as rejected.
    """
    with Job("post_patches", spark, input_dir, settings) as job:
        queue = write_snapshot(job["master_patches"].drop("sent_at").distinct())
        receipts = write_batched(
            queue.rows.where(is_not_blank("columnid")),
            service,
            key="columnid",
            order="patch_no",
            cells=PATCH_VALUE_COLUMNS,
            label="job_name",
            batch_size=batch_size,
            pause_seconds=pause_seconds,
            **settings.limits,
        )
        _record_receipts(job, MASTER_TABLE, service, receipts, "columnid", queue.count)
        rejected = keyless_patches(queue.rows).selectExpr(
            "job_name", "1L AS rejected_count"
        )
        count_columns = ("created_count", "updated_count", "rejected_count")
        return (
            union_all([receipts, rejected])
            .na.fill(0)
            .groupBy("job_name")
            .agg(
                expr("sum(sent_count + rejected_count) AS source_count"),
                *[F.sum(name).alias(name) for name in count_columns],
            )
        )


def mirror_table(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    service: TableService,
    table: str = PUBLIC_TABLE,
    key: str = "columnid",
    batch_size: int = 1_000,
    pause_seconds: float = 0.25,
) -> DataFrame:
    """Sync a stored table to a remote table, sending only the rows that differ.

    This publishes the public dictionary to the portal without truncating it. After a failure,
    rerun the job: it recomputes the diff and sends the remaining changes. Returns the service's
    row counts per action (``upsert`` or ``delete``).
    """
    with Job("mirror_table", spark, input_dir, settings) as job:
        df = fill_blanks(job[table])
        if df.isEmpty():
            raise EmptyTableError(
                f"{table} is empty, so every remote row would be deleted"
            )
        remote_df = scan_paged_table(
            spark, service, df.schema.toDDL(), key, **settings.limits
        )
        changes = write_snapshot(diff_rows(remote_df, df, key, gone=DELETE_CELL))
        action = when(col(DELETE_CELL), "delete").otherwise("upsert")
        receipts = write_batched(
            changes.rows.withColumns({"action": action, "patch_no": lit(0)}),
            service,
            key=key,
            order="patch_no",
            cells=changes.rows.drop(key).columns,
            label="action",
            sparse=False,
            batch_size=batch_size,
            pause_seconds=pause_seconds,
            **settings.limits,
        )
        _record_receipts(job, table, service, receipts, key, changes.count)
        count_columns = receipts.drop("action").columns
        return receipts.groupBy("action").agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
