"""Jobs and reports on the queue of sparse master patches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from fieldlore.functions.text import is_not_blank
from fieldlore.operators import history
from fieldlore.operators.frames import fill_blanks
from fieldlore.operators.patches import collapse_queue, keyless_patches
from fieldlore.plans.workspace import Job, Workspace
from fieldlore.schemas import MASTER_TABLE, PATCH_VALUE_COLUMNS
from fieldlore.settings import DEFAULTS, Settings


def apply_patches(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the queued patches into the master, column by column in ``patch_no`` order.

    Patches without a key are quarantined. Returns the patchable columns and an ``inserted`` flag
    for every field.
    """
    with Job("apply_patches", spark, input_dir, settings) as job:
        queue = job["master_patches"]
        master = job[MASTER_TABLE]
        patch = collapse_queue(queue).drop("patch_no")
        source_count, keyed_count = queue.agg(
            count("*"), count_if(is_not_blank("columnid"))
        ).first()
        counts = {"source_count": source_count, "written_count": keyed_count}
        new_keys = patch.select("columnid").join(master, "columnid", "left_anti")
        stored, inserted_keys, _ = job.together(
            lambda: job.patch_master(patch, insert=True, **counts),
            lambda: job.save("inserted_fields", new_keys),
            lambda: job.save("keyless_patches", keyless_patches(queue).distinct()),
        )
        flagged = stored.join(
            inserted_keys.withColumn("inserted", lit(True)), "columnid", "left"
        )
        result = fill_blanks(flagged, "columnid", *PATCH_VALUE_COLUMNS, "inserted")
        return result.na.fill({"inserted": False})


def field_status_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each field's status history, with the start and end time of each status."""
    return history.build_status_history(
        Workspace(spark, input_dir, settings)["master_patches"]
    )


def review_turnaround(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the time from field review request to response for each department."""
    workspace = Workspace(spark, input_dir, settings)
    return history.review_turnaround(
        workspace["master_patches"], workspace[MASTER_TABLE]
    )
