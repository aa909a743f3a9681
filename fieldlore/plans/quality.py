"""Data quality reports for the input tables and the field documentation."""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators import maintenance, quality
from fieldlore.operators.attachments import get_attachment_definitions
from fieldlore.operators.lookups import entries, get_lookup_keys
from fieldlore.plans.attachments import AttachmentComparison
from fieldlore.plans.submissions import Uploads
from fieldlore.plans.workspace import Job, Workspace
from fieldlore.schemas import FIELDS_TABLE, MASTER_TABLE
from fieldlore.session import run_concurrently
from fieldlore.settings import DEFAULTS, Settings

TABLE_KEYS = {
    "catalog_views": "view_id",
    FIELDS_TABLE: "columnid",
    "asset_inventory": "u_id",
    "dataset_inventory": "dataset_id",
    MASTER_TABLE: "columnid",
}
KEYED_LISTS = (
    "department_lookup",
    "coordinators",
    "global_fields",
    "global_field_defs",
)


def validate_inputs(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save row, blank key and duplicate key counts for the master rebuild's inputs."""
    with Job("validate_inputs", spark, input_dir, settings) as job:
        keys = {table: job[table].select(key) for table, key in TABLE_KEYS.items()}
        lookups = job["lookup_lists"]
        keys |= {
            name: entries(lookups, name).select("lookup_key") for name in KEYED_LISTS
        }
        return job.save("input_validation", quality.profile_keys(keys))


def master_integrity_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return master rows whose id, flags, status or type violate the integrity rules."""
    tables = Workspace(spark, input_dir, settings)
    field_types = get_lookup_keys(tables["lookup_lists"], "field_types", "field_type")
    return quality.find_integrity_violations(tables[MASTER_TABLE], field_types)


def inventory_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dataset ids missing from the catalog, asset inventory, dataset inventory or master."""
    tables = Workspace(spark, input_dir, settings)
    return quality.inventory_gaps(
        tables["catalog_views"],
        tables["asset_inventory"],
        tables["dataset_inventory"],
        tables[MASTER_TABLE],
    )


def unmapped_departments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return catalog department names that leave fields unmapped, with a suggested mapping."""
    tables = Workspace(spark, input_dir, settings)
    return quality.unmapped_departments(
        tables[FIELDS_TABLE], tables["dataset_inventory"], tables["lookup_lists"]
    )


def documentation_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute documentation coverage of public fields per steward, per department and overall."""
    return quality.documentation_coverage(
        Workspace(spark, input_dir, settings)[MASTER_TABLE]
    )


def top_undocumented_datasets(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    places: int = 10
) -> DataFrame:
    """Return each department's top ``places`` public datasets by undocumented field count."""
    return quality.rank_undocumented_datasets(
        Workspace(spark, input_dir, settings)[MASTER_TABLE], places
    )


def approx_dictionary_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct dataset and field name counts, and definition lengths, per department."""
    return quality.profile_departments(
        Workspace(spark, input_dir, settings)[MASTER_TABLE]
    )


def frequent_definitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return frequent definitions, such as placeholders and boilerplate that inflate coverage."""
    return quality.frequent_definitions(
        Workspace(spark, input_dir, settings)[MASTER_TABLE]
    )


def definition_conflicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fields whose portal, attached workbook and steward definitions conflict."""
    tables = Workspace(spark, input_dir, settings)
    comparison, submitted = run_concurrently(
        spark, lambda: AttachmentComparison(tables), lambda: Uploads(tables).rows
    )
    attached = get_attachment_definitions(comparison.fields, comparison.entries)
    portal = maintenance.get_portal_descriptions(
        tables[FIELDS_TABLE].where("field_description != ''")
    )
    return quality.find_definition_conflicts(
        tables[MASTER_TABLE], portal, attached, submitted
    )
