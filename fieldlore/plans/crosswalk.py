"""Import field definitions from an agency's own GIS database."""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators import crosswalk
from fieldlore.operators.crosswalk import Agency
from fieldlore.plans.workspace import Job, Workspace
from fieldlore.schemas import MASTER_TABLE
from fieldlore.scratch import materialize
from fieldlore.settings import DEFAULTS, Settings


def _get_entries_and_fields(
    workspace: Workspace, agency: Agency
) -> tuple[DataFrame, DataFrame]:
    layers = crosswalk.get_tracked_layers(workspace["dataset_inventory"], agency)
    entries = crosswalk.build_crosswalk_entries(workspace["agency_fields"], layers)
    return entries, crosswalk.get_layer_fields(workspace[MASTER_TABLE], layers, agency)


def crosswalk_definitions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    department: str = Agency.department,
    class_prefix: str = Agency.class_prefix,
) -> DataFrame:
    """Return the agency's definitions in the steward submission schema and export them as CSV.

    Also exports the count of entries with no matching master field, per feature class.
    """
    with Job("crosswalk_definitions", spark, input_dir, settings) as job:
        entries, fields = _get_entries_and_fields(job, Agency(department, class_prefix))
        join_inputs = job.together(
            lambda: materialize(entries), lambda: materialize(fields)
        )

        def export_submission() -> DataFrame:
            submission = materialize(crosswalk.crosswalk_to_master(*join_inputs))
            job.save_csv("agency_submission", submission)
            return submission

        submission, _ = job.together(
            export_submission,
            lambda: job.save_csv(
                "agency_unmatched_counts",
                crosswalk.count_unmatched_entries(*join_inputs),
            ),
        )
        return submission


def crosswalk_coverage(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    department: str = Agency.department,
    class_prefix: str = Agency.class_prefix,
) -> DataFrame:
    """Count the agency's fields with and without definitions, per feature class and overall."""
    workspace = Workspace(spark, input_dir, settings)
    return crosswalk.crosswalk_coverage(
        *_get_entries_and_fields(workspace, Agency(department, class_prefix))
    )


def crosswalk_gaps(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    department: str = Agency.department,
    class_prefix: str = Agency.class_prefix,
) -> DataFrame:
    """Return the agency's published fields that match no master field, with the reason for each."""
    workspace = Workspace(spark, input_dir, settings)
    agency = Agency(department, class_prefix)
    layers = crosswalk.get_tracked_layers(workspace["dataset_inventory"], agency)
    fields = crosswalk.get_layer_fields(workspace[MASTER_TABLE], layers, agency)
    return crosswalk.crosswalk_gaps(workspace["agency_fields"], layers, fields)
