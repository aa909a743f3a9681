"""Test that results shared by nightly job steps are computed once, including on edge-case inputs."""

from dataclasses import replace

import pytest

from fieldlore.plans import harvest, harvest_sql, master, master_sql
from fieldlore.plans.attachments import AttachmentComparison
from fieldlore.plans.workspace import Job, Workspace
from fieldlore.schemas import FIELDS_TABLE
from fieldlore.settings import DEFAULTS
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.plain import ReferenceJobs
from tests.test_plans import get_physical_plan


def test_backend_id_patch_scans_dataset_ids_once(spark, odd_dir, session_conf):
    session_conf({"spark.sql.adaptive.enabled": "false"})
    plan = get_physical_plan(
        master.build_backend_id_patch(Workspace(spark, odd_dir, DEFAULTS))
    )
    assert plan.count("ReadSchema: struct<datasetid:string>") == 1


def test_backend_ids_merge_into_bucketed_master_without_materializing(
    spark, on_inputs, monkeypatch
):
    def check(input_dir):
        master_df = master.maintain_master(
            spark, input_dir, replace(DEFAULTS, buckets=8)
        )
        assert_matches_sql(master_df, input_dir, master_sql.MAINTAINED_MASTER)

    monkeypatch.setattr(
        master, "materialize", lambda _: pytest.fail("written to scratch")
    )
    on_inputs(check, ("dirty", "odd"))


def test_harvest_joins_asset_inventory_and_layers_once(spark, odd_dir, monkeypatch):
    original_save, saved_dfs = Job.save, {}

    def spy_save(job, table, df, **options):
        saved_dfs[table] = df
        return original_save(job, table, df, **options)

    monkeypatch.setattr(Job, "save", spy_save)
    fields_df = harvest.harvest_catalog(spark, odd_dir)
    assert_matches_sql(fields_df, odd_dir, harvest_sql.HARVESTED_FIELDS)
    assert not any(
        "asset_inventory" in path for path in saved_dfs[FIELDS_TABLE].inputFiles()
    )
    assert get_physical_plan(saved_dfs[FIELDS_TABLE]).count("FileScan") == 5


def test_reports_reuse_classification_and_only_include_fields_with_workbooks(
    spark, on_inputs
):
    def check(input_dir):
        comparison = AttachmentComparison(Workspace(spark, input_dir, DEFAULTS))
        assert get_physical_plan(comparison.workbooks).count("FileScan") == 1
        assert set(collect_tuples(comparison.fields, "datasetid")) == set(
            collect_tuples(comparison.workbooks, "datasetid")
        )
        assert_same_rows(
            comparison.match_report(),
            ReferenceJobs(input_dir).attachment_match_report(),
        )

    on_inputs(check, ("dirty", "odd", "empty"))
