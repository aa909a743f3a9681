"""Derive status history and review turnaround times from the patch queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, min_by, unix_micros

from fieldlore.functions import rules
from fieldlore.functions.text import is_not_blank
from fieldlore.operators.frames import fill_blanks
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.sequences import (
    rank_within,
    ranked_median,
    find_consecutive_runs,
)

MICROS_PER_HOUR = 3_600_000_000


def build_status_history(queue: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per run of a field's consecutive patches with the same status."""
    status_patches = queue.where(is_not_blank("columnid") & isnotnull("status"))
    deduplicated = status_patches.select(
        "columnid", "patch_no", "status", "sent_at"
    ).distinct()
    return find_consecutive_runs(
        deduplicated, "columnid", "patch_no", "status"
    ).selectExpr(
        "columnid",
        "int(run_no) AS spell_no",
        "head.status AS status",
        "head.patch_no AS first_patch_no",
        "row_count AS patch_count",
        "head.sent_at AS valid_from",
        "next_head.sent_at AS valid_to",
        "next_head IS NULL AS is_current",
    )


def compute_review_wait_times(queue: DataFrame) -> DataFrame:
    """Compute the ``hours`` from each field's first review request to the next response, if any."""
    timestamped_patches = queue.where("sent_at IS NOT NULL AND columnid IS NOT NULL")
    requests = (
        timestamped_patches.where(col("status") == rules.FOR_REVIEW)
        .groupBy("columnid")
        .agg(
            expr("min(patch_no) AS request_no"),
            expr("min_by(sent_at, patch_no) AS asked_at"),
        )
    )
    responses = timestamped_patches.where(col("status").isin(*rules.SUBMITTED))
    wait_hours = (unix_micros("sent_at") - unix_micros("asked_at")) / MICROS_PER_HOUR
    first_responses = (
        lookup_join(responses, requests, "columnid", "inner")
        .where("patch_no > request_no")
        .groupBy("columnid")
        .agg(min_by(wait_hours, "patch_no").alias("hours"))
    )
    return requests.join(first_responses, "columnid", "left").select(
        "columnid", "hours"
    )


def review_turnaround(queue: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate requested and answered fields and mean, exact median and max wait by department.

    Ties are broken by field id so that ranking many equal wait times is spread across tasks.
    """
    departments = fill_blanks(master, "columnid", "department")
    wait_times = compute_review_wait_times(queue).join(departments, "columnid")
    flagged = wait_times.withColumn("answered", isnotnull("hours"))
    ranked = rank_within(flagged, ["department", "answered"], ["hours", "columnid"])
    return ranked.groupBy("department").agg(
        expr("count(1) AS requested_fields"),
        expr("count(hours) AS answered_fields"),
        expr("avg(hours) AS mean_hours"),
        ranked_median("hours").alias("median_hours"),
        expr("max(hours) AS max_hours"),
    )
