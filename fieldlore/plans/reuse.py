"""Reports on the glossary, related datasets and definitions that stewards can reuse."""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators import glossary, reuse
from fieldlore.plans.workspace import Workspace
from fieldlore.schemas import FIELDS_TABLE, MASTER_TABLE
from fieldlore.settings import DEFAULTS, Settings


def glossary_usage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each glossary term's uses, and near misses that differ only in case or padding."""
    tables = Workspace(spark, input_dir, settings)
    return glossary.glossary_usage(tables[MASTER_TABLE], tables["lookup_lists"])


def glossary_candidates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return widely used field names that are not yet in the glossary."""
    tables = Workspace(spark, input_dir, settings)
    return glossary.glossary_candidates(tables[MASTER_TABLE], tables["lookup_lists"])


def field_synonym_groups(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group field names that are linked by steward aliases or glossary entries."""
    tables = Workspace(spark, input_dir, settings)
    return glossary.group_synonyms(tables[MASTER_TABLE], tables["lookup_lists"])


def suggest_definitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest definitions for open fields that have none.

    Uses the most common definition among fields with the same name and type in other datasets.
    """
    return reuse.suggest_definitions(
        Workspace(spark, input_dir, settings)[MASTER_TABLE]
    )


def rescue_renamed_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match defined fields pending deletion due to an API name change to their replacements."""
    tables = Workspace(spark, input_dir, settings)
    return reuse.detect_renamed_fields(tables[MASTER_TABLE], tables[FIELDS_TABLE])


def derived_view_lineage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each derived view's root asset and the nearest steward in its lineage."""
    return reuse.resolve_view_lineage(
        Workspace(spark, input_dir, settings)["asset_inventory"]
    )


def dataset_families(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group related datasets that can share a data dictionary."""
    tables = Workspace(spark, input_dir, settings)
    return reuse.dataset_families(tables[MASTER_TABLE], tables["dataset_inventory"])


def similar_schemas(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all dataset pairs with field name Jaccard similarity >= 0.8, e.g. yearly editions."""
    return reuse.similar_schemas(Workspace(spark, input_dir, settings)[MASTER_TABLE])
