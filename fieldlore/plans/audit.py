"""Jobs and reports that audit table loads from the input load log and the output directory."""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators import audit
from fieldlore.plans.workspace import Job, Workspace
from fieldlore.settings import DEFAULTS, Settings


def _read_load_log(workspace: Workspace) -> DataFrame:
    input_log = workspace["load_log"]
    return (
        input_log.unionByName(workspace.store.load_log())
        if workspace.settings.output_dir
        else input_log
    )


def audit_loads(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile row counts for every load and save the audit results."""
    with Job("audit_loads", spark, input_dir, settings) as job:
        return job.save("load_audit", audit.load_audit(_read_load_log(job)))


def job_status_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a status message for each run to the outbox and export load outcomes as CSV."""
    with Job("job_status_report", spark, input_dir, settings) as job:
        loads = _read_load_log(job)
        messages, _ = job.together(
            lambda: job.save(
                "status_outbox", audit.summarize_job_runs(loads, settings.host)
            ),
            lambda: job.save_csv(
                "judged_loads", audit.judged_loads(loads), ascii_only=True
            ),
        )
        return messages


def load_failure_streaks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report tables with two or more consecutive load failures and when they recovered."""
    return audit.find_failure_streaks(
        _read_load_log(Workspace(spark, input_dir, settings))
    )
