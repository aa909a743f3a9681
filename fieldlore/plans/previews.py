"""Dry-run reports that preview each job's changes to the master table.

Patches are returned as sparse rows, where null means "keep the existing value". They can also be
sent to a remote master table with ``sources.remote_tables.write_batched``.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators import curation, maintenance, master, submissions
from fieldlore.operators.frames import fill_blanks
from fieldlore.plans.attachments import AttachmentComparison
from fieldlore.plans.master import build_backend_id_patch, rebuild_master
from fieldlore.plans.submissions import Uploads
from fieldlore.plans.workspace import Workspace
from fieldlore.schemas import FIELDS_TABLE, MASTER_TABLE
from fieldlore.settings import DEFAULTS, Settings


def rebuild_patch(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the patch that ``update_master`` would merge."""
    return master.build_master_patch(
        rebuild_master(Workspace(spark, input_dir, settings))
    )


def master_change_preview(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cell-level changes that ``update_master`` would make to existing fields."""
    tables = Workspace(spark, input_dir, settings)
    return master.find_changed_cells(
        tables[MASTER_TABLE], master.build_master_patch(rebuild_master(tables))
    )


def stale_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fields and definitions that ``maintain_master`` would delete."""
    tables = Workspace(spark, input_dir, settings)
    columns = (
        "columnid",
        "datasetid",
        "field_name",
        "data_steward",
        "status",
        "field_definition",
    )
    return fill_blanks(
        maintenance.stale_fields(tables[MASTER_TABLE], tables[FIELDS_TABLE]), *columns
    )


def backend_id_patch(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the patch that corrects outdated backend ids, including those of stale fields."""
    return build_backend_id_patch(Workspace(spark, input_dir, settings))


def newly_documented(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the patch that sets ``field_documented`` on documented fields missing the flag."""
    return maintenance.newly_documented(
        Workspace(spark, input_dir, settings)[MASTER_TABLE]
    )


def portal_patch(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the patch that ``sync_portal_definitions`` would merge."""
    tables = Workspace(spark, input_dir, settings)
    return maintenance.portal_patch(
        tables[MASTER_TABLE], tables[FIELDS_TABLE], settings.run_time
    )


def attachment_patch(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the patch that ``reconcile_attachments`` would merge."""
    return AttachmentComparison(Workspace(spark, input_dir, settings)).patch()


def submission_patch(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the patch that ``ingest_submissions`` would merge."""
    tables = Workspace(spark, input_dir, settings)
    routed = submissions.route_submissions(Uploads(tables).rows, tables[MASTER_TABLE])
    return submissions.submission_patch(submissions.accepted_edits(routed))


def outdated_definitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return curated definitions that ``update_master`` would keep after a name or type change."""
    tables = Workspace(spark, input_dir, settings)
    return curation.outdated_definitions(tables[MASTER_TABLE], tables[FIELDS_TABLE])


def overwritten_definitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return curated definitions ``apply_patches`` would replace or clear, with the source job."""
    tables = Workspace(spark, input_dir, settings)
    return curation.overwritten_definitions(
        tables[MASTER_TABLE], tables["master_patches"]
    )
