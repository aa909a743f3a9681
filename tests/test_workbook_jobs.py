"""Test jobs that read workbooks against their row-by-row reference implementations."""

from collections import Counter
from dataclasses import replace

import pytest

from fieldlore.cli import JOBS
from fieldlore.plans.attachments import (
    AttachmentComparison,
    read_dictionary_sheets,
    reconcile_attachments,
)
from fieldlore.plans.submissions import ingest_submissions, list_submission_files
from fieldlore.schemas import MASTER_TABLE
from tests.support import odd_portal
from tests.support.compare import (
    assert_columns,
    assert_same_rows,
    collect_tuples,
    read_csv_export,
    read_json_export,
)
from tests.support.plain import ROUTES, ReferenceJobs
from tests.support.tables import at, make_master_row

WORKBOOK_JOBS = """
    read_dictionary_sheets classify_attachments attachment_match_report fields_only_in_master
    fields_only_in_attachment attachment_near_matches overlooked_dictionaries
    reconcile_attachments read_steward_workbooks route_submissions upload_receipts
    validate_submitted_values ingest_submissions definition_conflicts
    attachment_patch submission_patch
""".split()


@pytest.mark.parametrize("job", WORKBOOK_JOBS)
def test_job_matches_reference_implementation(spark, on_inputs, job):
    def check(input_dir):
        result_df = assert_columns(JOBS[job](spark, input_dir), job)
        assert_same_rows(result_df, getattr(ReferenceJobs(input_dir), job)())

    on_inputs(check)


def test_edge_case_inputs_cover_every_job_and_route(odd_dir):
    reference = ReferenceJobs(odd_dir)
    assert all(list(getattr(reference, job)()) for job in WORKBOOK_JOBS)
    assert {row["route"] for row in reference.route_submissions()} == set(ROUTES)


def test_invalid_dictionaries_are_quarantined_with_reason(
    spark, odd_dir, settings, store
):
    read_dictionary_sheets(spark, odd_dir, settings)
    reasons = dict(
        collect_tuples(store.read("rejected_dictionaries"), "download_url", "reason")
    )
    assert reasons.pop(odd_portal.TRUNCATED_URL).startswith("unreadable workbook")
    assert reasons.pop(odd_portal.NARROW_URL) == "fewer than 4 headers on row 5"
    assert list(reasons.values()) == ["no sheet named DataDictionary"]


def test_reconciliation_writes_reports_and_is_idempotent(
    spark, odd_dir, settings, store
):
    reference = ReferenceJobs(odd_dir)
    reconcile_attachments(spark, odd_dir, settings)
    for name in ("fields_only_in_attachment", "attachment_match_report"):
        assert len(read_csv_export(store, name)) == len(
            list(getattr(reference, name)())
        )
    missing_counts = {
        row["columnid"]: int(row["omitted_by"]) + int(row["undefined_rows"])
        for row in read_csv_export(store, "fields_only_in_master")
    }
    assert missing_counts == Counter(
        row["columnid"] for row in reference.fields_only_in_master()
    )
    patched_ids = {
        row["columnid"] for row in read_csv_export(store, "attachment_patch")
    }
    assert patched_ids == {"trees_zip", "trees_height", "trees_height2", "trees_girth"}
    assert [row["datasetid"] for row in read_csv_export(store, "pdf_attachments")] == [
        "pdf"
    ]
    other_dataset_ids = {
        row["datasetid"] for row in read_csv_export(store, "other_attachments")
    }
    assert other_dataset_ids == {"cut", "narrow", "nourl"}
    assert (
        store.load(MASTER_TABLE).source_count,
        store.load(MASTER_TABLE).written_count,
    ) == (4, 4)

    assert_same_rows(
        reconcile_attachments(spark, odd_dir, settings),
        reference.reconcile_attachments(),
    )
    assert store.load(MASTER_TABLE).written_count == 0


def interrupt_reconciliation(spark, input_dir, settings, table):
    """Inject a failure when the job writes ``table`` and return the settings needed to resume it."""

    def inject_failure(load):
        if load.target_id == table:
            raise OSError("planned")

    resumable_settings = replace(settings, resumable=True)
    with pytest.raises(OSError, match="planned"):
        reconcile_attachments(
            spark, input_dir, replace(resumable_settings, check_load=inject_failure)
        )
    return resumable_settings


@pytest.mark.parametrize("input_dir", ["dirty", "odd", "empty"], indirect=True)
def test_restart_merges_stored_patch_without_recomputing_comparison(
    spark, input_dir, settings, store, monkeypatch
):
    resumable_settings = interrupt_reconciliation(
        spark, input_dir, settings, MASTER_TABLE
    )
    monkeypatch.setattr(
        AttachmentComparison, "__init__", lambda *_: pytest.fail("compared again")
    )
    merged_df = reconcile_attachments(spark, input_dir, resumable_settings)
    assert_same_rows(merged_df, ReferenceJobs(input_dir).reconcile_attachments())
    assert store.load(MASTER_TABLE).source_count == len(
        read_csv_export(store, "attachment_patch")
    )
    assert set(Counter(collect_tuples(store.load_log(), "target_id")).values()) == {1}


def test_missing_report_or_later_run_recomputes_comparison(
    spark, odd_dir, settings, store
):
    resumable_settings = interrupt_reconciliation(
        spark, odd_dir, settings, "pdf_attachments"
    )
    reconcile_attachments(spark, odd_dir, resumable_settings)
    assert [row["datasetid"] for row in read_csv_export(store, "pdf_attachments")] == [
        "pdf"
    ]
    assert store.load(MASTER_TABLE).written_count == 4

    reconcile_attachments(
        spark, odd_dir, replace(resumable_settings, run_time=at("2025-03-02T00:00:00"))
    )
    assert (
        store.version("pdf_attachments"),
        store.load(MASTER_TABLE).written_count,
    ) == (2, 0)


def test_ingestion_quarantines_unmatched_submissions_and_invalid_uploads(
    spark, odd_dir, settings, store
):
    ingest_submissions(spark, odd_dir, settings)
    assert collect_tuples(store.read("unmatched_submissions"), "columnid") == [
        ("ponds_new",)
    ]
    rejected_uploads = collect_tuples(
        store.read("rejected_uploads"), "download_url", "sheet_name"
    )
    assert rejected_uploads == [
        (odd_portal.upload_url("failed"), None),
        (odd_portal.upload_url("junk"), None),
        (odd_portal.upload_url("shuffled"), "notes"),
    ]
    assert len(read_json_export(store, "uploaded_files")) == 8
    patches_by_id = {
        row["columnid"]: row for row in read_json_export(store, "submission_patch")
    }
    assert list(patches_by_id["ponds_sent"])[1:] == [
        "field_type_flag",
        "status",
        "date_last_changed",
    ]

    rerun_df = ingest_submissions(spark, odd_dir, settings)
    assert_same_rows(rerun_df, ReferenceJobs(odd_dir).ingest_submissions())


def test_ingestion_without_submissions_skips_master_write(
    spark, make_input, settings, store
):
    result_df = ingest_submissions(
        spark, make_input(master_dictionary=[make_master_row("a_b")]), settings
    )
    assert (result_df.count(), store.version(MASTER_TABLE)) == (1, 0)


def test_malformed_responses_are_quarantined(spark, odd_dir, settings, store):
    list_submission_files(spark, odd_dir, settings)
    assert collect_tuples(store.read("malformed_responses"), "response_id") == [(4,)]
