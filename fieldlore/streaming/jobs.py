"""Entry points for the streaming jobs.

They are called like the batch jobs, with a streaming DataFrame in place of each incremental input
table. ``sources.tables.read_table_stream`` creates one from a folder of Parquet files.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.plans.workspace import Job
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.streaming import catalog, loads, patches, submissions


def stream_catalog_harvest(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    catalog_views: DataFrame,
) -> DataFrame:
    """Update the tabular fields, replacing each view's fields with those from its latest hit."""
    with Job("stream_catalog_harvest", spark, input_dir, settings) as job:
        return catalog.harvest_hits(job, catalog_views)


def stream_apply_patches(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    master_patches: DataFrame,
) -> DataFrame:
    """Apply sparse patches to the master table, tolerating late and duplicate patches."""
    with Job("stream_apply_patches", spark, input_dir, settings) as job:
        return patches.apply_patch_stream(job, master_patches)


def stream_steward_progress(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    master_patches: DataFrame,
) -> DataFrame:
    """Update each steward's done and open field counts as statuses change."""
    with Job("stream_steward_progress", spark, input_dir, settings) as job:
        return patches.track_steward_progress(job, master_patches)


def stream_ingest_submissions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    form_responses: DataFrame,
) -> DataFrame:
    """Merge stewards' uploads into the master table as they arrive, reading only new workbooks."""
    with Job("stream_ingest_submissions", spark, input_dir, settings) as job:
        return submissions.ingest_response_stream(job, form_responses)


def stream_upload_downloads(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    form_responses: DataFrame,
    downloaded_files: DataFrame,
) -> DataFrame:
    """Flag the uploaded files that were not fetched within a day."""
    with Job("stream_upload_downloads", spark, input_dir, settings) as job:
        return submissions.track_download_outcomes(
            job, form_responses, downloaded_files
        )


def stream_load_health(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    load_log: DataFrame,
) -> DataFrame:
    """Update each job's daily counts of loads, failures and rows written."""
    with Job("stream_load_health", spark, input_dir, settings) as job:
        return loads.track_load_health(job, load_log)
