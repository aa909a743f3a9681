"""Test the physical plan properties that let reports scale to large tables."""

import re

import pytest

from fieldlore.cli import JOBS
from fieldlore.plans import workspace
from fieldlore.scratch import materialize
from fieldlore.sources import sheets
from tests.support.compare import assert_same_rows
from tests.support.plain import ReferenceJobs

# Each of these reports is a single lazy query, so its physical plan covers all its work.
REPORTS = """
    dataset_ownership rebuild_patch master_change_preview stale_fields newly_documented
    portal_patch missing_datasets steward_todo steward_progress steward_roster steward_handovers
    master_integrity_check inventory_gaps unmapped_departments documentation_coverage
    top_undocumented_datasets approx_dictionary_profile glossary_usage glossary_candidates
    rescue_renamed_fields outdated_definitions overwritten_definitions backend_id_patch
""".split()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS)
def test_plan_avoids_python_udfs_forced_broadcast_and_single_partition(
    spark, sample_dir, session_conf, report
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(JOBS[report](spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(JOBS["top_undocumented_datasets"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_portal_patch_scans_and_shuffles_each_table_once(
    spark, sample_dir, session_conf
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(JOBS["portal_patch"](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_host_filter_is_pushed_down_to_scan(spark, sample_dir, session_conf):
    session_conf({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_physical_plan(JOBS["list_submission_files"](spark, sample_dir))
    assert "StringStartsWith(download_url,https://forms.example.org/)" in plan


def get_shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    columns = set()
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
    return columns


@pytest.mark.parametrize("job", ["classify_attachments", "route_submissions"])
@pytest.mark.parametrize(
    "url_list_bytes", [0, 1 << 20], ids=["long list", "short list"]
)
def test_binary_columns_of_large_file_table_are_not_shuffled(
    spark, sample_dir, monkeypatch, session_conf, job, url_list_bytes
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "SPLIT_BYTES", 1)
    monkeypatch.setattr(workspace, "URL_LIST_BYTES", url_list_bytes)
    captured_dfs = []
    monkeypatch.setattr(
        sheets, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    assert_same_rows(
        JOBS[job](spark, sample_dir), getattr(ReferenceJobs(sample_dir), job)()
    )
    shuffled_columns = get_shuffled_columns(*captured_dfs)
    assert "download_url" in shuffled_columns and not shuffled_columns & {
        "file_bytes",
        "content",
    }
