"""Incrementally update the tabular fields table from a stream of catalog hits."""

from pyspark.sql import DataFrame

from fieldlore.operators import harvest
from fieldlore.operators.frames import union_all
from fieldlore.operators.patches import DELETED_COLUMN
from fieldlore.plans.workspace import Job
from fieldlore.streaming.runner import run_available_batches, read_table_or_empty

LIVE_FIELDS = "live_tabular_fields"


def _fields(views_df: DataFrame) -> DataFrame:
    return harvest.extract_tabular_fields(views_df, carry=["hit_no"]).select(
        "columnid",
        "systemid",
        "hit_no",
        "dataset_name",
        "department",
        "field_name",
        "field_render_type",
        "field_description",
    )


def harvest_hits(job: Job, hits_df: DataFrame) -> DataFrame:
    """Replace all fields of each view with those from its latest hit.

    The state store holds each view's latest hit, so a late older hit leaves the fields unchanged.
    """
    latest_views_df = harvest.get_latest_views(hits_df)

    def merge_batch(views_df: DataFrame, batch_id: str) -> None:
        # Also emit a tombstone for every view, so that views with no remaining fields are removed.
        tombstones_df = views_df.selectExpr(
            "view_id AS systemid", f"true AS {DELETED_COLUMN}"
        )
        changes_df = union_all(
            [
                _fields(views_df).selectExpr("*", f"false AS {DELETED_COLUMN}"),
                tombstones_df,
            ]
        )
        job.store.merge(LIVE_FIELDS, changes_df, ["systemid"], batch_id)

    run_available_batches(job, LIVE_FIELDS, latest_views_df, merge_batch, "update")
    return read_table_or_empty(job, LIVE_FIELDS, _fields(latest_views_df))
