"""Incrementally update daily load statistics from a stream of load records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from fieldlore.operators.audit import summarize_daily_health
from fieldlore.plans.workspace import Job
from fieldlore.streaming.runner import (
    add_to_totals,
    run_available_batches,
    read_table_or_empty,
)

DAILY_HEALTH = "daily_load_health"
_LOAD_METRIC_COLUMNS = (
    "job_name",
    "finished_at",
    "source_count",
    "written_count",
    "stored_count",
)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation
    combines them before the shuffle, and batch timestamps show whether the row was seen before.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.where("is_new").drop("is_new")


def track_load_health(job: Job, loads_df: DataFrame) -> DataFrame:
    """Count loads, failures and rows per job and UTC day, ignoring duplicate records."""
    new_loads_df = _deduplicate_stream(
        loads_df.select("load_no", *_LOAD_METRIC_COLUMNS)
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        add_to_totals(
            job,
            DAILY_HEALTH,
            summarize_daily_health(batch_df),
            ["job_name", "load_day"],
            batch_id,
        )

    run_available_batches(job, DAILY_HEALTH, new_loads_df, merge_batch, "update")
    return read_table_or_empty(job, DAILY_HEALTH, summarize_daily_health(new_loads_df))
