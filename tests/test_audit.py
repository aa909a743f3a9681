"""Tests for row count audits of loads in the input load log and the library's own log."""

from fieldlore.plans.audit import audit_loads, job_status_report
from tests.support.compare import collect_tuples, read_csv_export


def test_audit_allows_five_percent_row_count_tolerance(spark, odd_dir):
    outcomes = [
        outcome
        for _, outcome in collect_tuples(
            audit_loads(spark, odd_dir), "load_no", "outcome"
        )
    ]
    assert outcomes == [
        "success",
        "failed",
        "failed",
        "success",
        "success",
        "failed",
        "failed",
    ]


def test_status_report_includes_loads_into_output_directory(
    spark, odd_dir, settings, store
):
    store.replace("short", spark.range(4), source_count=100)
    messages = dict(
        collect_tuples(job_status_report(spark, odd_dir, settings), "run_id", "message")
    )
    assert messages[0] == (
        "FAILED: short-> Total Rows:100, Rows Inserted: 4, Link: http://data.example.org/short"
    )
    audited_loads = read_csv_export(store, "judged_loads")
    assert len(audited_loads) == 8 and all(
        row["target_name"].isascii() for row in audited_loads
    )
