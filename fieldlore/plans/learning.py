"""ML jobs that use the master dictionary's text to prefill, check and route its entries."""

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators import learning, meaning, topics
from fieldlore.operators.classifier import compute_accuracy
from fieldlore.operators.lookups import get_lookup_keys
from fieldlore.plans.workspace import Job, Workspace
from fieldlore.schemas import MASTER_TABLE
from fieldlore.settings import DEFAULTS, Settings


def _save_with_accuracy(job: Job, subject: str, predictions: DataFrame) -> DataFrame:
    stored = job.save(f"{subject}_predictions", predictions)
    job.save_json(f"{subject}_accuracy", compute_accuracy(stored))
    return stored


def predict_type_flag(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict whether each field is categorical or unique, and report the held-out accuracy."""
    with Job("predict_type_flag", spark, input_dir, settings) as job:
        stored = _save_with_accuracy(
            job, "type_flag", learning.predict_type_flags(job[MASTER_TABLE])
        )
        return stored.toDF("columnid", "known_flag", "predicted_flag", "confidence")


def predict_field_type(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each field's type label from its text alone, and report the held-out accuracy."""
    with Job("predict_field_type", spark, input_dir, settings) as job:
        field_types = get_lookup_keys(job["lookup_lists"], "field_types", "field_type")
        stored = _save_with_accuracy(
            job,
            "field_type",
            learning.predict_field_types(job[MASTER_TABLE], field_types),
        )
        return stored.toDF("columnid", "known_type", "predicted_type", "confidence")


def predict_department(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each dataset's department from its text alone, and report the held-out accuracy."""
    with Job("predict_department", spark, input_dir, settings) as job:
        stored = _save_with_accuracy(
            job, "department", learning.predict_departments(job[MASTER_TABLE])
        )
        return stored.toDF(
            "datasetid", "known_department", "predicted_department", "confidence"
        )


def match_glossary_by_meaning(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_score: float = 0.6,
) -> DataFrame:
    """Suggest semantically similar glossary terms for fields that match no term by name."""
    workspace = Workspace(spark, input_dir, settings)
    return meaning.match_glossary_terms(
        workspace[MASTER_TABLE], workspace["lookup_lists"], min_score
    )


def dataset_topics(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    topic_count: int | None = None,
) -> DataFrame:
    """Cluster datasets by topic to help plan documentation work across departments."""
    return topics.dataset_topics(
        Workspace(spark, input_dir, settings)[MASTER_TABLE], topic_count
    )
