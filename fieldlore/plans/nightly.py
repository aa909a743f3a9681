"""Nightly pipeline that refreshes the public dictionary from the latest catalog scan."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators.frames import fill_blanks
from fieldlore.plans.attachments import reconcile_attachments
from fieldlore.plans.harvest import harvest_catalog
from fieldlore.plans.master import (
    maintain_master,
    publish_dictionary,
    sync_portal_definitions,
    update_master,
)
from fieldlore.plans.submissions import ingest_submissions
from fieldlore.plans.workspace import MIN_BUCKET_BYTES, Job, Workspace
from fieldlore.schemas import MASTER_TABLE
from fieldlore.scratch import new_scratch_path, scratch_scope
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.sources.folders import Folder

log = logging.getLogger(__name__)

# Job order sets definition precedence: an attached workbook overrides a portal description,
# and submissions are ignored for fields that the workbook completes.
NIGHTLY_JOBS = (
    harvest_catalog,
    update_master,
    maintain_master,
    sync_portal_definitions,
    reconcile_attachments,
    ingest_submissions,
    publish_dictionary,
)
_RUN_FILE = "run.json"


def _register_run(marker_dir: Folder, input_uri: str) -> None:
    """Record the input URI so a different run with the same run time is not treated as complete."""
    if not marker_dir.exists(_RUN_FILE):
        marker_dir.create_json(_RUN_FILE, {"input": input_uri})
    elif (registered_uri := marker_dir.read_json(_RUN_FILE)["input"]) != input_uri:
        raise ValueError(
            f"the run with this time read {registered_uri}; give a new run its own run_time"
        )


def nightly_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the nightly jobs in order, each reading the upstream output, and return the master.

    The run stops at the first failed job. Rerunning with the same output directory and run time
    skips completed jobs and the failed job's completed writes. Each write therefore happens
    exactly once and has one load record, regardless of where the failure occurred.
    """
    output_dir = settings.output_dir or new_scratch_path(spark)
    # The run merges five patches into the master, so a large master is worth bucketing first.
    buckets = Workspace(spark, input_dir, settings).master_buckets(MIN_BUCKET_BYTES)
    settings = replace(settings, output_dir=output_dir, buckets=buckets, resumable=True)
    marker_dir = Folder(spark, f"{output_dir}/finished_jobs/{settings.run_id}")
    _register_run(marker_dir, Folder(spark, input_dir).uri)
    for job in NIGHTLY_JOBS:
        marker = f"{job.__name__}.json"
        if marker_dir.exists(marker):
            log.info("%s had finished in an earlier attempt", job.__name__)
            continue
        with scratch_scope(spark):
            job(spark, input_dir, settings)
        marker_dir.create_json(
            marker, {"run_id": settings.run_id, "job_name": job.__name__}
        )
    with Job("nightly_refresh", spark, input_dir, settings) as refresh_job:
        refresh_job.report_status()
        return fill_blanks(refresh_job[MASTER_TABLE])
