"""Ingest stewards' uploads as they arrive and track whether their files are downloaded."""

from collections.abc import Callable
from datetime import timedelta
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, unix_micros

from fieldlore.functions import rules
from fieldlore.operators import submissions
from fieldlore.operators.frames import fill_blanks, union_all
from fieldlore.plans.submissions import Uploads
from fieldlore.plans.workspace import Downloads, Job
from fieldlore.schemas import MASTER_TABLE, UPLOADS_TABLE
from fieldlore.scratch import materialize
from fieldlore.session import get_shuffle_partitions
from fieldlore.sources.folders import Folder
from fieldlore.streaming.runner import (
    estimate_bucket_count,
    run_available_batches,
    read_matching_rows,
    merge_into_master,
    upsert_rows,
    read_table_or_empty,
)

UPLOAD_OUTCOMES = "upload_outcomes"
_BASELINE = "submission_baseline"
_EDITS = "accepted_edits"
_UPLOADS_BY_URL = "uploads_by_url"
# Master table columns that determine whether an uploaded row is accepted.
_VALIDATION_COLUMNS = (
    "datasetid",
    "do_not_process",
    "global_field",
    "status",
    "date_last_changed",
)
# Use one state store per join partition instead of four, and skip the read-before-write that only
# serves to count state rows. Existing checkpoints keep their original state format.
_JOIN_STATE_CONF = {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _build_bucketed_upload_lookup(job: Job) -> Callable[[DataFrame], Downloads] | None:
    """Copy a large table of recorded uploads, bucketed by URL, to avoid a full scan per batch.

    The copy is rebuilt when the source table's size changes. Returns None for live downloads and
    small tables, which need no copy.
    """
    source = UPLOADS_TABLE if job.is_stored(UPLOADS_TABLE) else "downloaded_files"
    if (job.settings.transport and source != UPLOADS_TABLE) or not (
        num_buckets := estimate_bucket_count(job, source)
    ):
        return None
    files_df = (
        job[source]
        if source == UPLOADS_TABLE
        else job.recorded_files(job.settings.form_host)
    )
    job.store.rewrite(
        _UPLOADS_BY_URL,
        files_df,
        ["download_url"],
        num_buckets,
        f"{source}/{job.size(source)}",
    )
    return lambda urls_df: Downloads(
        job.store.read_around(_UPLOADS_BY_URL, urls_df), urls_df
    )


def ingest_response_stream(job: Job, responses: DataFrame) -> DataFrame:
    """Merge workbooks from incoming responses into the master table and return the edited fields.

    Rows are validated against a snapshot of the master table taken when the stream first started.
    Accepted edits are stored with their ordering, so a late older upload only fills missing values.
    """
    if not job.is_stored(_BASELINE):
        snapshot_df = (
            job[MASTER_TABLE]
            .where(rules.is_editable())
            .select("columnid", *_VALIDATION_COLUMNS)
        )
        job.store.rewrite(
            _BASELINE,
            snapshot_df,
            ["columnid"],
            estimate_bucket_count(job, MASTER_TABLE),
        )
    upload_lookup = _build_bucketed_upload_lookup(job)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        uploads = Uploads(job, batch_df, upload_lookup)
        baseline_df = job.store.read_around(_BASELINE, uploads.parsed.rows)
        accepted_df, rejected_df = uploads.edits_and_rejects(baseline_df)

        def merge_edits() -> None:
            existing_df = read_matching_rows(job, _EDITS, accepted_df, ["columnid"])
            edits_df = materialize(
                submissions.merge_edits(union_all([accepted_df, existing_df]))
            )
            job.together(
                lambda: upsert_rows(job, _EDITS, edits_df, ["columnid"], batch_id),
                lambda: merge_into_master(
                    job, submissions.submission_patch(edits_df), batch_id
                ),
            )

        # A file may be listed again with a different timestamp, so store rejected rows without it.
        unmatched_df = rejected_df.drop("submitted_at")
        job.together(
            merge_edits,
            lambda: job.store.merge(
                "unmatched_upload_rows", unmatched_df, submissions.ROW_KEY, batch_id
            ),
            lambda: job.store.merge(
                "rejected_uploads", uploads.parsed.rejects, ["download_url"], batch_id
            ),
        )

    run_available_batches(job, _EDITS, responses, merge_batch)
    edited_df = read_table_or_empty(job, _EDITS, job[MASTER_TABLE].select("columnid"))
    value_columns = (
        *submissions.ANSWER_COLUMNS,
        "status",
        "date_last_changed",
        "field_documented",
    )
    return fill_blanks(
        job[MASTER_TABLE].join(edited_df, "columnid", "left_semi"),
        "columnid",
        *value_columns,
    )


def _get_initial_salt_count(job: Job, salts: int) -> int:
    """Return the salt count saved on the first run, since the state is partitioned by salt."""
    folder = Folder(job.spark, f"{job.store.root}/stream_checkpoints")
    name = "upload_salts.json"
    if not folder.exists(name):
        folder.create_json(name, salts)
    return folder.read_json(name)


def track_download_outcomes(
    job: Job,
    responses: DataFrame,
    downloads_df: DataFrame,
    early: timedelta = timedelta(hours=1),
    deadline: timedelta = timedelta(hours=24),
    salts: int | None = None,
) -> DataFrame:
    """Track each upload's ``outcome``: ``fetched`` or ``failed`` if on time, otherwise ``overdue``.

    A stream-stream outer join requires watermarks, which would drop late rows. Instead, each upload
    is stored as overdue on arrival, and an inner join updates it whenever its download arrives.
    To reduce skew, responses that list the same file, and duplicates of a response, are spread over
    ``salts`` join state partitions. Each download is replicated per salt, so every extra salt adds
    work to all tasks. Assuming about one download per file and a hot file listed by a third of all
    responses, the default of sqrt(partitions / 3) minimizes the largest task.
    """
    salts = _get_initial_salt_count(
        job, salts or max(2, isqrt(get_shuffle_partitions(job.spark) // 3))
    )
    host = job.settings.form_host
    keys = ["response_id", "file_id"]
    uploads_df = submissions.explode_submission_files(responses, host).select(
        *keys,
        "received_at",
        "download_url",
        pmod(F.hash("response_id", spark_partition_id()), lit(salts)).alias("salt"),
    )
    attempts_df = downloads_df.where(
        col("download_url").startswith(f"https://{host}/")
    ).selectExpr(
        "download_url",
        "fetched_at",
        "if(file_bytes IS NULL, 'failed', 'fetched') AS outcome",
        f"explode(sequence(0, {salts - 1})) AS salt",
    )
    delay = unix_micros("fetched_at") - unix_micros("received_at")
    microsecond = timedelta(microseconds=1)
    is_on_time = delay.between(-early // microsecond, deadline // microsecond)
    columns = (*keys, "received_at", "fetched_at", "outcome")
    events_df = union_all(
        [
            uploads_df.join(attempts_df, ["download_url", "salt"]).where(is_on_time),
            uploads_df.withColumn("outcome", lit("overdue")),
        ]
    ).select(*columns)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        # A duplicate response rejoins its download in the same batch, and max() prefers that
        # timestamp to the overdue row's null.
        latest_df = batch_df.groupBy(*keys).agg(
            expr("max(struct(fetched_at, outcome, received_at)) AS best")
        )
        job.store.merge(
            UPLOAD_OUTCOMES,
            latest_df.select(*keys, "best.*").select(*columns),
            keys,
            batch_id,
        )

    run_available_batches(
        job, UPLOAD_OUTCOMES, events_df, merge_batch, rocksdb_conf=_JOIN_STATE_CONF
    )
    return read_table_or_empty(job, UPLOAD_OUTCOMES, events_df)
