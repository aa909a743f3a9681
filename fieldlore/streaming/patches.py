"""Incrementally update the master table and steward counts from a stream of sparse patches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from fieldlore.functions import rules
from fieldlore.operators.frames import fill_blanks
from fieldlore.operators.master import filter_master_by_scope
from fieldlore.operators.patches import collapse_queue, keyless_patches
from fieldlore.plans.workspace import Job
from fieldlore.schemas import MASTER_TABLE, PATCH_VALUE_COLUMNS
from fieldlore.scratch import materialize
from fieldlore.streaming.runner import (
    add_to_totals,
    estimate_bucket_count,
    run_available_batches,
    merge_into_master,
    read_table_or_empty,
)

KEYLESS_PATCHES = "keyless_patches"
STEWARD_COUNTS = "steward_counts"
_LAST_PATCHES = "last_patch_numbers"
_FIELD_STATES = "assigned_field_states"


def apply_patch_stream(job: Job, patches_df: DataFrame) -> DataFrame:
    """Merge patches into the master table and return the patched fields with ``last_patch_no``.

    The state store tracks which patch set each value, so a late patch only updates values that no
    newer patch has set. Patches without a key are quarantined.
    """
    collapsed_df = collapse_queue(patches_df).withColumnRenamed(
        "patch_no", "last_patch_no"
    )

    def merge_batch(updates_df: DataFrame, batch_id: str) -> None:
        job.together(
            lambda: merge_into_master(job, updates_df.drop("last_patch_no"), batch_id),
            lambda: job.store.merge(
                _LAST_PATCHES,
                updates_df.drop(*PATCH_VALUE_COLUMNS),
                ["columnid"],
                batch_id,
            ),
        )

    def quarantine_batch(batch_df: DataFrame, batch_id: str) -> None:
        job.store.merge(KEYLESS_PATCHES, batch_df.distinct(), ["patch_no"], batch_id)

    job.together(
        lambda: run_available_batches(
            job, "patched_cells", collapsed_df, merge_batch, "update"
        ),
        lambda: run_available_batches(
            job, KEYLESS_PATCHES, keyless_patches(patches_df), quarantine_batch
        ),
    )
    patched_df = job[MASTER_TABLE].join(
        read_table_or_empty(
            job, _LAST_PATCHES, collapsed_df.drop(*PATCH_VALUE_COLUMNS)
        ),
        "columnid",
    )
    return fill_blanks(patched_df, "columnid", *PATCH_VALUE_COLUMNS, "last_patch_no")


def track_steward_progress(job: Job, patches_df: DataFrame) -> DataFrame:
    """Update each steward's ``done_fields`` and ``open_fields`` as statuses change.

    The assignable fields and their stewards are snapshotted when the stream first starts. Each
    batch adjusts the counts only for the fields that it completes or reopens.
    """
    if not job.is_stored(STEWARD_COUNTS):
        assigned_df = filter_master_by_scope(job[MASTER_TABLE], "assignable")
        states_df = assigned_df.select(
            "columnid", "data_steward", rules.is_done().alias("done")
        )
        job.store.rewrite(
            _FIELD_STATES,
            states_df,
            ["columnid"],
            estimate_bucket_count(job, MASTER_TABLE),
        )
        initial_counts_df = job[_FIELD_STATES].selectExpr(
            "data_steward", "int(done) AS done_fields", "int(NOT done) AS open_fields"
        )
        add_to_totals(job, STEWARD_COUNTS, initial_counts_df, ["data_steward"], "start")

    def merge_batch(updates_df: DataFrame, batch_id: str) -> None:
        transitions_df = materialize(
            job.store.read_around(_FIELD_STATES, updates_df)
            .join(updates_df, "columnid")
            .where("done != done_now")
            .selectExpr("columnid", "data_steward", "done_now AS done")
        )
        deltas_df = transitions_df.selectExpr(
            "data_steward",
            "if(done, 1L, -1L) AS done_fields",
            "if(done, -1L, 1L) AS open_fields",
        )
        # Write the counts first to keep replays idempotent: until the states are merged, a replay
        # finds the same transitions, and the store skips counts that already include this batch.
        add_to_totals(job, STEWARD_COUNTS, deltas_df, ["data_steward"], batch_id)
        job.store.merge(_FIELD_STATES, transitions_df, ["columnid"], batch_id)

    statuses_df = (
        patches_df.where("status IS NOT NULL AND columnid IS NOT NULL")
        .groupBy("columnid")
        .agg(max_by(rules.is_done(), "patch_no").alias("done_now"))
    )
    run_available_batches(job, STEWARD_COUNTS, statuses_df, merge_batch, "update")
    return job[STEWARD_COUNTS]
