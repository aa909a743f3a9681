"""The nightly refresh matches running its jobs sequentially, even after a failure and restart."""

from collections import Counter
from dataclasses import replace

import pytest

from fieldlore.operators.patches import upsert
from fieldlore.operators.submissions import route_submissions
from fieldlore.plans import harvest_sql, master_sql, nightly
from fieldlore.plans.master import maintain_master, publish_dictionary
from fieldlore.plans.workspace import Job
from fieldlore.schemas import MASTER_TABLE, PUBLIC_TABLE, SHEET_COLUMNS
from fieldlore.sources.folders import Folder
from tests.support.compare import (
    assert_columns,
    assert_same_rows,
    collect_tuples,
    failure_notices,
    run_sql,
)
from tests.support.plain import ReferenceJobs
from tests.support.tables import arrow_table


def expected_masters(input_dir):
    """Compute the expected synced, final and public rows using the SQL and Python references."""
    fields = run_sql(input_dir, f"WITH {harvest_sql.HARVEST_CTES} FROM harvested")

    def apply_sql(sql, rows):
        rows_by_key = {row["columnid"]: row for row in rows}
        tables = {"asset_fields": fields, MASTER_TABLE: arrow_table(MASTER_TABLE, rows)}
        return [
            rows_by_key[row["columnid"]] | row
            for row in run_sql(input_dir, sql, **tables).to_pylist()
        ]

    updated = run_sql(
        input_dir, master_sql.UPDATED_MASTER, asset_fields=fields
    ).to_pylist()
    synced = apply_sql(
        master_sql.SYNCED_MASTER, apply_sql(master_sql.MAINTAINED_MASTER, updated)
    )
    reconciled = list(ReferenceJobs(input_dir, synced).reconcile_attachments())
    ingested = ReferenceJobs(input_dir, reconciled).ingest_submissions()
    documentation_columns = (
        "global_field",
        "data_dictionary_attached",
        "field_definition",
    )
    final = [
        row | {"field_documented": any(row[name] for name in documentation_columns)}
        for row in ingested
    ]
    public = run_sql(
        input_dir,
        master_sql.PUBLIC_DICTIONARY,
        **{MASTER_TABLE: arrow_table(MASTER_TABLE, final)},
    )
    return {"synced": synced, "final": final, "public": public.to_pylist()}


def test_nightly_refresh_matches_sequential_jobs(
    spark, dirty_dir, odd_dir, settings, store
):
    expected = expected_masters(dirty_dir)
    final = assert_columns(
        nightly.nightly_refresh(spark, dirty_dir, settings), "nightly_refresh"
    )
    assert_same_rows(final, expected["final"])
    assert_same_rows(store.read(PUBLIC_TABLE), expected["public"])
    assert store.load(MASTER_TABLE).buckets is None
    pending_patch_counts = [
        len(store.load(MASTER_TABLE, version).earlier_folders)
        for version in range(1, 7)
    ]
    assert pending_patch_counts == [0, 0, 1, 2, 3, 0]
    with pytest.raises(ValueError, match="its own run_time"):
        nightly.nightly_refresh(spark, odd_dir, settings)


def test_nightly_refresh_resumes_after_each_failure(
    spark, odd_dir, settings, store, monkeypatch
):
    """Five jobs fail once each, either before or just after a write is committed."""
    expected = expected_masters(odd_dir)
    original_create_json = Folder.create_json
    faults = {
        ("harvest_catalog", "attachments"): "before",
        ("maintain_master", MASTER_TABLE): "after",
        ("reconcile_attachments", MASTER_TABLE): "before",
        ("ingest_submissions", MASTER_TABLE): "after",
        ("publish_dictionary", PUBLIC_TABLE): "before",
    }
    failing_jobs = [job for job, _ in faults]

    def create_json_with_faults(self, name, record):
        failure_point = faults.pop(
            (record.get("job_name"), record.get("target_id")), None
        )
        if failure_point != "before":
            original_create_json(self, name, record)
        if failure_point:
            raise OSError("planned")

    monkeypatch.setattr(Folder, "create_json", create_json_with_faults)
    monkeypatch.setattr(nightly, "MIN_BUCKET_BYTES", 1)
    for job in failing_jobs:
        with pytest.raises(OSError, match="planned"):
            nightly.nightly_refresh(spark, odd_dir, settings)
        assert store.version(PUBLIC_TABLE) == 0
        if job == "reconcile_attachments":
            assert_same_rows(store.read(MASTER_TABLE).na.fill(""), expected["synced"])

    assert_same_rows(
        nightly.nightly_refresh(spark, odd_dir, settings), expected["final"]
    )
    assert_same_rows(store.read(PUBLIC_TABLE), expected["public"])
    assert sorted(notice["job_name"] for notice in failure_notices(store)) == sorted(
        failing_jobs
    )
    write_counts = Counter(collect_tuples(store.load_log(), "job_name", "target_id"))
    assert set(write_counts.values()) == {1}
    assert (store.version(MASTER_TABLE), store.load(MASTER_TABLE).buckets) == (6, 8)


def test_upsert_does_not_shuffle_bucketed_master(
    spark, sample_dir, settings, session_conf
):
    publish_dictionary(spark, sample_dir, replace(settings, buckets=8))
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = Job("later_job", spark, sample_dir, settings)
    patch = spark.range(99).selectExpr("string(id) AS columnid", "'' AS status")
    plan = upsert(job.master(), patch)._jdf.queryExecution().executedPlan().toString()
    assert job.buckets == 8 and "Bucketed: true" in plan and plan.count("Exchange") == 1

    sheet_exprs = [f"string(id) AS {name}" for name in SHEET_COLUMNS]
    uploaded = spark.range(99).selectExpr(
        *sheet_exprs, "timestamp_seconds(id) AS submitted_at"
    )
    routed = route_submissions(uploaded, job.patch_master(patch))
    assert "Bucketed: true" in routed._jdf.queryExecution().executedPlan().toString()


def test_master_bucketing_uses_total_size_regardless_of_task_count(
    spark, sample_dir, settings, store, monkeypatch
):
    master_bytes = Job("sizing", spark, sample_dir, settings).size(MASTER_TABLE)
    monkeypatch.setattr(nightly, "MIN_BUCKET_BYTES", master_bytes)
    monkeypatch.setattr(nightly, "NIGHTLY_JOBS", (publish_dictionary,))
    nightly.nightly_refresh(spark, sample_dir, settings)
    assert store.load(MASTER_TABLE).buckets == 8


def test_publishing_merges_pending_patches_once(
    spark, sample_dir, settings, store, monkeypatch
):
    original_save, input_files_by_table = Job.save, {}

    def spy_save(job, table, df, **kwargs):
        input_files_by_table[table] = set(df.inputFiles())
        return original_save(job, table, df, **kwargs)

    monkeypatch.setattr(Job, "save", spy_save)
    publish_dictionary(spark, sample_dir, settings)
    patch = store.read(MASTER_TABLE).selectExpr("columnid", "'patched' AS field_alias")
    Job("patching", spark, sample_dir, settings).patch_master(patch)
    published = publish_dictionary(spark, sample_dir, settings)
    assert set(collect_tuples(published, "field_alias")) == {("patched",)}
    assert input_files_by_table[PUBLIC_TABLE] == set(
        store.read(MASTER_TABLE).inputFiles()
    )


def test_maintenance_buckets_large_master(
    spark, sample_dir, settings, store, monkeypatch
):
    expected = maintain_master(spark, sample_dir)
    monkeypatch.setattr("fieldlore.plans.master.MIN_BUCKET_BYTES", 1, raising=False)
    assert collect_tuples(
        maintain_master(spark, sample_dir, settings)
    ) == collect_tuples(expected)
    assert store.load(MASTER_TABLE).buckets == 8
