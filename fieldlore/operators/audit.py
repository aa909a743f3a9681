"""Validate the loads in a load log by their row counts, and build status summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    expr,
    format_string,
    lit,
    try_divide,
    upper,
    when,
)

from fieldlore.functions.text import null_to_empty
from fieldlore.functions.times import utc_day
from fieldlore.operators.sequences import find_consecutive_runs

SUCCESS, FAILED = "success", "failed"
TOLERANCE_PERCENT = 5
# Format of each load's line in a status message.
STATUS_LINE_FORMAT = "%s: %s-> Total Rows:%s, Rows Inserted: %s, Link: %s"
_LINES_PER_CHUNK = 4_096


def classify_load_outcome(tolerance_percent: int = TOLERANCE_PERCENT) -> Column:
    """Classify a load as ``success`` or ``failed`` by comparing its counts with the source count.

    A load succeeds if the stored count matches exactly or the written count is within tolerance.
    """
    source_count, written_count = (
        col(name).cast("decimal(20)") for name in ("source_count", "written_count")
    )
    within_tolerance = (
        F.abs(written_count - source_count) * 100 <= source_count * tolerance_percent
    )
    passed = (
        (written_count == source_count)
        | (col("stored_count") == col("source_count"))
        | within_tolerance
    )
    return when(passed, SUCCESS).otherwise(FAILED)


def _get_load_outcomes(loads: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated loads with their ``outcome`` and the given columns."""
    return loads.select(
        "load_no", *columns, classify_load_outcome().alias("outcome")
    ).distinct()


def judged_loads(loads: DataFrame) -> DataFrame:
    """Return deduplicated loads with all their columns and their ``outcome``."""
    return _get_load_outcomes(loads, *loads.drop("load_no").columns)


def load_audit(loads: DataFrame) -> DataFrame:
    """Return each load's ``outcome`` and its ratio of written rows to source rows."""
    with_ratio = loads.withColumn(
        "written_ratio", try_divide("written_count", "source_count")
    )
    return _get_load_outcomes(
        with_ratio, "run_id", "target_id", "written_ratio"
    ).select("load_no", "run_id", "target_id", "outcome", "written_ratio")


def _concat_messages(messages: DataFrame, *keys: Column) -> DataFrame:
    sorted_messages = expr("sort_array(collect_list(struct(load_no, message))).message")
    return messages.groupBy("run_id", "job_name", *keys).agg(
        expr("min(load_no) AS load_no"),
        expr("sum(load_count) AS load_count"),
        expr("sum(failed_count) AS failed_count"),
        array_join(sorted_messages, "\n").alias("message"),
    )


def summarize_job_runs(loads: DataFrame, host: str) -> DataFrame:
    """Build one status message per job run, with a line for each of its loads.

    Lines are first concatenated in chunks of consecutive load numbers, so the final aggregation
    handles a few long values instead of every load of a large run.
    """
    display_columns = ("target_name", "source_count", "written_count", "target_id")
    target_name, source_count, written_count, target_id = (
        null_to_empty(col(column).cast("string")) for column in display_columns
    )
    link = concat(lit(f"http://{host}/"), target_id)
    line = format_string(
        STATUS_LINE_FORMAT,
        upper("outcome"),
        target_name,
        source_count,
        written_count,
        link,
    )
    lines = _get_load_outcomes(loads, "run_id", "job_name", *display_columns).select(
        "run_id",
        "job_name",
        "load_no",
        expr("1L AS load_count"),
        (col("outcome") == FAILED).cast("long").alias("failed_count"),
        line.alias("message"),
    )
    chunks = _concat_messages(lines, expr(f"load_no div {_LINES_PER_CHUNK}"))
    return _concat_messages(chunks).selectExpr(
        "run_id",
        "job_name",
        "concat(if(failed_count > 0, 'FAILED: ', 'SUCCESS: '), job_name) AS subject",
        "load_count",
        "failed_count",
        "message",
    )


def find_failure_streaks(loads: DataFrame, min_length: int = 2) -> DataFrame:
    """Find runs of consecutive failed loads per target, and whether a successful load followed."""
    outcome_runs = find_consecutive_runs(
        _get_load_outcomes(loads, "target_id", "finished_at"),
        "target_id",
        "load_no",
        "outcome",
    )
    streaks = outcome_runs.where(
        (col("head.outcome") == FAILED) & (col("row_count") >= min_length)
    )
    return streaks.selectExpr(
        "target_id",
        "head.load_no AS first_load_no",
        "last_order AS last_load_no",
        "row_count AS failed_loads",
        "head.finished_at AS started_at",
        "next_head IS NOT NULL AS recovered",
        "next_head.finished_at AS recovered_at",
    )


def summarize_daily_health(loads: DataFrame) -> DataFrame:
    """Count loads, failures and rows per job and day. ``loads`` must already be deduplicated."""
    finished_loads = loads.where("finished_at IS NOT NULL")
    return finished_loads.groupBy(
        "job_name", utc_day("finished_at").alias("load_day")
    ).agg(
        expr("count(1) AS load_count"),
        count_if(classify_load_outcome() == FAILED).alias("failed_count"),
        expr("coalesce(sum(source_count), 0) AS source_rows"),
        expr("coalesce(sum(written_count), 0) AS written_rows"),
    )
