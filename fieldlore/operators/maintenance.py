"""Sync the master with the portal: stale fields, backend ids and portal descriptions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from fieldlore.functions import rules
from fieldlore.functions.documents import parse_json_object, get_json_string
from fieldlore.functions.text import (
    is_not_blank,
    last_non_blank,
    null_to_empty,
    or_null,
)
from fieldlore.operators.frames import distinct_keys, filter_values
from fieldlore.operators.joins import lookup_join


def stale_fields(master: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the master rows that are no longer in the field table, regardless of status."""
    return master.join(distinct_keys(fields, "columnid"), "columnid", "left_anti")


def build_migration_requests(master: DataFrame) -> DataFrame:
    """Return one ``requested_id`` per dataset in the master.

    The fetch step uses the same ``distinct_keys``, so Spark scans the master once for both.
    """
    dataset_ids = master.where(is_not_blank("datasetid")).selectExpr(
        "datasetid AS requested_id"
    )
    return distinct_keys(dataset_ids, "requested_id")


def parse_migration_outcomes(responses: DataFrame) -> DataFrame:
    """Parse each dataset's migration response into an outcome and its new backend id, if any."""
    parsed = responses.withColumn("document", parse_json_object("body"))
    outcome = (
        when(~col("answered"), "failed")
        .when(col("document").isNull(), "malformed")
        .when(col("nbeid") != "", "migrated")
        .otherwise("not_migrated")
    )
    return parsed.withColumn(
        "nbeid", null_to_empty(get_json_string("document", "$.nbeId"))
    ).select(expr("requested_id AS datasetid"), outcome.alias("outcome"), "nbeid")


def resolve_backend_ids(
    master: DataFrame, fields: DataFrame, migrations: DataFrame
) -> DataFrame:
    """Build a patch for each outdated ``nbeid``: child view, else migrated id, else dataset id."""
    child_views = (
        fields.where(is_not_blank("childview") & is_not_blank("systemid"))
        .groupBy(expr("systemid AS datasetid"))
        .agg(max_by("childview", "row_no").alias("childview"))
    )
    backend_ids = child_views.join(migrations, "datasetid", "full").select(
        "datasetid", coalesce("childview", or_null("nbeid")).alias("_backend_id")
    )
    return (
        lookup_join(master.where(is_not_blank("datasetid")), backend_ids, "datasetid")
        .withColumn("_backend_id", coalesce("_backend_id", "datasetid"))
        .where("NOT nbeid <=> _backend_id")
        .selectExpr("columnid", "_backend_id AS nbeid")
    )


def newly_documented(master: DataFrame) -> DataFrame:
    """Build a patch that sets ``field_documented`` on documented rows that lack the flag."""
    unflagged = master.where(rules.is_documented() & ~rules.is_set("field_documented"))
    return unflagged.selectExpr("columnid", "true AS field_documented")


def restore_documented_flags(master: DataFrame) -> DataFrame:
    """Apply the ``newly_documented`` update directly, without a join.

    A rebuild uses only portal descriptions, so it clears the flag on fields with curated text.
    """
    restored_flag = when(rules.is_documented(), True).otherwise(col("field_documented"))
    return master.withColumn("field_documented", restored_flag)


def get_portal_descriptions(fields: DataFrame) -> DataFrame:
    """Return each field's latest non-blank description as ``field_definition``, or null."""
    return (
        fields.where(isnotnull("columnid"))
        .groupBy("columnid")
        .agg(last_non_blank("field_description", "row_no").alias("field_definition"))
    )


def portal_patch(
    master: DataFrame, fields: DataFrame, updated_at: datetime
) -> DataFrame:
    """Build a patch that copies portal descriptions and flags fields no longer on the portal.

    Fields with curated text are skipped. One outer join finds both kinds of change, so each
    table is read and shuffled once.
    """
    uncurated = filter_values(
        master.where(rules.is_valid()), "status", rules.CURATED, negate=True
    )
    portal_fields = get_portal_descriptions(fields).withColumn("listed", lit(True))
    has_description = isnotnull("field_definition")
    is_removed = isnull("listed")
    status_update = struct(
        *rules.status_update_columns(rules.ENTERED_ON_PORTAL, updated_at),
        lit(True).alias("field_documented")
    )
    return (
        uncurated.select("columnid")
        .join(portal_fields, "columnid", "left")
        .where(has_description | is_removed)
        .withColumns(
            {
                "stamp": when(has_description, status_update),
                "privateordeleted": when(is_removed, True),
            }
        )
        .select("columnid", "field_definition", "stamp.*", "privateordeleted")
    )
