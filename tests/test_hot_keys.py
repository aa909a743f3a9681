"""Tests for correctness under cluster-scale plans: no broadcasts, skewed join partitions split."""

import pytest

from fieldlore.cli import JOBS
from tests.support.compare import assert_same_rows
from tests.support.plain import ReferenceJobs
from tests.support.tables import write_skewed_copy
from tests.test_plans import get_physical_plan

JOINING_JOBS = """
    rebuild_patch backend_id_patch portal_patch mark_for_review steward_notices crosswalk_gaps
    field_status_history load_failure_streaks job_status_report suggest_definitions
    derived_view_lineage similar_schemas
""".split()


@pytest.fixture(scope="module")
def lopsided_dir(spark, sample_dir, tmp_path_factory):
    return write_skewed_copy(sample_dir, tmp_path_factory.mktemp("lopsided"))


@pytest.fixture(autouse=True)
def plans_for_large_tables(session_conf):
    session_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256",
        }
    )


def test_rebuild_patch_uses_skew_join_for_hot_dataset(spark, lopsided_dir):
    patch_df = JOBS["rebuild_patch"](spark, lopsided_dir)
    patch_df.collect()
    assert "(skew=true) [coalesce(datasetid" in get_physical_plan(patch_df)


@pytest.mark.parametrize("job", ["attachment_patch", "submission_patch"])
def test_job_matches_reference_implementation(spark, lopsided_dir, job):
    assert_same_rows(
        JOBS[job](spark, lopsided_dir), getattr(ReferenceJobs(lopsided_dir), job)()
    )
