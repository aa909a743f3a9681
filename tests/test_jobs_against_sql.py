"""Each job with a reference SQL query matches it on typical, edge-case and empty inputs."""

import pytest

from fieldlore.cli import JOBS
from fieldlore.plans import (
    attachments_sql,
    audit_sql,
    crosswalk_sql,
    exchange_sql,
    harvest_sql,
    master_sql,
    patches_sql,
    previews_sql,
    quality_sql,
    reuse_sql,
    submissions_sql,
)
from tests.support.compare import assert_columns, assert_matches_sql

SQL_BY_JOB = {
    "harvest_catalog": harvest_sql.HARVESTED_FIELDS,
    "harvest_tabular_fields": harvest_sql.TABULAR_FIELDS,
    "harvest_geo_fields": harvest_sql.GEO_FIELDS,
    "missing_datasets": harvest_sql.MISSING_DATASETS,
    "backfill_missing_datasets": harvest_sql.BACKFILLED_FIELDS,
    "harvest_attachments": harvest_sql.ATTACHED_FILES,
    "flatten_catalog_metadata": harvest_sql.METADATA_ATTRIBUTES,
    "schema_drift": harvest_sql.DRIFTED_FIELDS,
    "dataset_ownership": master_sql.DATASET_OWNERS,
    "build_master": master_sql.BUILT_MASTER,
    "update_master": master_sql.UPDATED_MASTER,
    "fetch_migration_records": master_sql.MIGRATION_OUTCOMES,
    "maintain_master": master_sql.MAINTAINED_MASTER,
    "sync_portal_definitions": master_sql.SYNCED_MASTER,
    "publish_dictionary": master_sql.PUBLIC_DICTIONARY,
    "rebuild_patch": master_sql.REBUILD_PATCH,
    "master_change_preview": previews_sql.CHANGED_CELLS,
    "stale_fields": previews_sql.STALE_FIELDS,
    "backend_id_patch": previews_sql.CHANGED_BACKEND_IDS,
    "newly_documented": previews_sql.UNFLAGGED_FIELDS,
    "portal_patch": previews_sql.PORTAL_PATCH,
    "outdated_definitions": previews_sql.OUTDATED_DEFINITIONS,
    "overwritten_definitions": previews_sql.OVERWRITTEN_DEFINITIONS,
    "download_attachments": attachments_sql.DOWNLOAD_OUTCOMES,
    "list_submission_files": submissions_sql.UPLOADED_FILES,
    "crosswalk_definitions": crosswalk_sql.AGENCY_SUBMISSION,
    "crosswalk_coverage": crosswalk_sql.AGENCY_COVERAGE,
    "crosswalk_gaps": crosswalk_sql.AGENCY_GAPS,
    "apply_patches": patches_sql.PATCHED_MASTER,
    "field_status_history": patches_sql.STATUS_HISTORY,
    "review_turnaround": patches_sql.REVIEW_TURNAROUND,
    "export_definitions_csv": exchange_sql.ASCII_DEFINITIONS,
    "export_patches_json": exchange_sql.SPARSE_PATCHES,
    "audit_loads": audit_sql.LOAD_AUDIT,
    "job_status_report": audit_sql.STATUS_MESSAGES,
    "load_failure_streaks": audit_sql.FAILURE_STREAKS,
    "validate_inputs": quality_sql.KEY_PROFILES,
    "master_integrity_check": quality_sql.INTEGRITY_VIOLATIONS,
    "inventory_gaps": quality_sql.INVENTORY_GAPS,
    "unmapped_departments": quality_sql.UNMAPPED_DEPARTMENTS,
    "documentation_coverage": quality_sql.DOCUMENTATION_COVERAGE,
    "top_undocumented_datasets": quality_sql.MOST_UNDOCUMENTED,
    "frequent_definitions": quality_sql.FREQUENT_DEFINITIONS,
    "glossary_usage": reuse_sql.GLOSSARY_USAGE,
    "glossary_candidates": reuse_sql.GLOSSARY_CANDIDATES,
    "field_synonym_groups": reuse_sql.SYNONYM_GROUPS,
    "suggest_definitions": reuse_sql.SUGGESTED_DEFINITIONS,
    "rescue_renamed_fields": reuse_sql.RENAMED_FIELDS,
    "derived_view_lineage": reuse_sql.VIEW_LINEAGE,
    "dataset_families": reuse_sql.DATASET_FAMILIES,
    "similar_schemas": reuse_sql.SIMILAR_SCHEMAS,
}
JOBS_REJECTING_EMPTY_INPUT = (
    "harvest_catalog",
    "maintain_master",
    "publish_dictionary",
)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_output_matches_reference_sql(spark, on_inputs, job):
    def check(input_dir):
        assert_matches_sql(
            assert_columns(JOBS[job](spark, input_dir), job), input_dir, SQL_BY_JOB[job]
        )

    on_inputs(
        check,
        [
            "sample",
            "dirty",
            "odd",
            *([] if job in JOBS_REJECTING_EMPTY_INPUT else ["empty"]),
        ],
    )
