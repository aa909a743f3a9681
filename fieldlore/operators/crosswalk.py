"""Match the field list of an agency's map layers to the fields in the master table.

An *entry* is a row of the left join from published fields to the agency's definitions. Duplicate
entries are aggregated into one row, with their count in ``entries``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, isnull, lit, when

from fieldlore.functions.text import normalize_key, null_to_empty
from fieldlore.operators.frames import count_by, fill_blanks, repeat_rows, union_all
from fieldlore.operators.joins import lookup_join, tiled_join

# Destination value for fields that the agency excludes from the portal.
DO_NOT_PUBLISH = "Do Not Publish"
# Submission columns that are populated from the master.
FIELD_COLUMNS = (
    "columnid",
    "dataset_name",
    "open_data_portal_url",
    "field_name",
    "field_type",
)
COVERAGE_COUNTS = {
    "field_count": "entries",
    "with_definition": "if(defined, entries, 0)",
    "without_definition": "if(lacking, entries, 0)",
    "with_definition_in_master": "if(defined, entries * fields, 0)",
    "without_definition_in_master": "if(lacking, entries * fields, 0)",
}


@dataclass(frozen=True)
class Agency:
    """An agency's department in the master, and the prefix of its feature classes."""

    department: str = "Transit Authority"
    class_prefix: str = "tra."


def get_tracked_layers(inventory: DataFrame, agency: Agency) -> DataFrame:
    """Return each tracked layer's ``feature_class`` with each ``datasetid``, or ``''`` if blank."""
    layer_name = normalize_key("layer_name")
    feature_class = concat(lit(agency.class_prefix.lower()), layer_name)
    return (
        inventory.where(layer_name != "")
        .select(
            feature_class.alias("feature_class"),
            null_to_empty("dataset_id").alias("datasetid"),
        )
        .distinct()
    )


def _normalize_agency_fields(agency_fields: DataFrame) -> DataFrame:
    return agency_fields.select(
        "row_no",
        "sheet",
        "destination_attribute",
        normalize_key("feature_class").alias("feature_class"),
        normalize_key("source_attribute").alias("attribute"),
        normalize_key("destination_attribute").alias("name"),
        null_to_empty("attribute_definition").alias("field_definition"),
    )


def _filter_published(sheet_rows: DataFrame) -> DataFrame:
    field_list = sheet_rows.where("sheet = 'field_list'")
    return field_list.where(~col("destination_attribute").eqNullSafe(DO_NOT_PUBLISH))


def build_crosswalk_entries(agency_fields: DataFrame, layers: DataFrame) -> DataFrame:
    """Build the entries for tracked layers.

    An entry is ``defined`` if either sheet has a definition for it and ``lacking`` if either has
    none, so it can be both.
    """
    normalized = _normalize_agency_fields(agency_fields)
    join_keys = ["feature_class", "attribute"]
    definition_counts = count_by(
        normalized.where("sheet = 'field_defs' AND attribute != ''"),
        join_keys,
        "partners",
    )
    tracked_fields = lookup_join(
        _filter_published(normalized),
        layers.select("feature_class").distinct(),
        "feature_class",
        "left_semi",
    )
    return (
        lookup_join(tracked_fields, definition_counts, join_keys)
        .groupBy(
            "feature_class",
            "name",
            "field_definition",
            expr("partners IS NOT NULL OR field_definition != '' AS defined"),
            expr("partners IS NULL OR field_definition = '' AS lacking"),
        )
        .agg(expr("sum(coalesce(partners, 1)) AS entries"))
    )


def get_layer_fields(master: DataFrame, layers: DataFrame, agency: Agency) -> DataFrame:
    """Return the agency's master rows, keyed by ``feature_class`` and normalised ``name``."""
    agency_rows = master.where(col("department") == agency.department)
    fields = fill_blanks(agency_rows, "datasetid", *FIELD_COLUMNS)
    named_fields = fields.withColumn("name", normalize_key("field_name")).where(
        "name != ''"
    )
    return tiled_join(layers.where("datasetid != ''"), named_fields, ["datasetid"])


def crosswalk_to_master(entries: DataFrame, fields: DataFrame) -> DataFrame:
    """Return one row per defined entry and matching field, in the steward sheet schema."""
    matched = tiled_join(
        entries.where("defined"), fields, ["feature_class", "name"]
    ).selectExpr(
        *FIELD_COLUMNS,
        "field_definition",
        "'' AS field_alias",
        "'' AS field_type_flag",
        "entries",
    )
    return repeat_rows(matched, "entries")


def _with_field_counts(entries: DataFrame, fields: DataFrame) -> DataFrame:
    join_keys = ["feature_class", "name"]
    return lookup_join(
        entries, count_by(fields, join_keys, "fields"), join_keys
    ).na.fill(0, ["fields"])


def count_unmatched_entries(entries: DataFrame, fields: DataFrame) -> DataFrame:
    """Count the defined entries per feature class, and how many match no master field."""
    return (
        _with_field_counts(entries.where("defined"), fields)
        .groupBy("feature_class")
        .agg(
            expr("sum(entries) AS defined_entries"),
            expr("sum(if(fields = 0, entries, 0)) AS entries_without_field"),
        )
    )


def crosswalk_coverage(entries: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute ``COVERAGE_COUNTS`` per feature class, plus a total row even for empty input."""
    class_counts = (
        _with_field_counts(entries, fields)
        .groupBy(expr("false AS is_total"), "feature_class")
        .agg(
            *[
                expr(f"sum({count_expr}) AS {name}")
                for name, count_expr in COVERAGE_COUNTS.items()
            ]
        )
    )
    total_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in COVERAGE_COUNTS]
    return union_all(
        [
            class_counts,
            class_counts.selectExpr(
                "true AS is_total", "'' AS feature_class", *total_exprs
            ),
        ]
    )


def crosswalk_gaps(
    agency_fields: DataFrame, layers: DataFrame, fields: DataFrame
) -> DataFrame:
    """Find the published rows of the field list that match no master field, with the ``reason``.

    The reason identifies the first lookup that failed, and therefore what needs fixing:

    * ``untracked_layer``: the layer is not in the inventory;
    * ``layer_without_dataset``: the layer is in the inventory but has no dataset id;
    * ``dataset_without_fields``: the master has no named field of the agency in those datasets;
    * ``unknown_field``: none of those fields matches the row's name.
    """
    tracked_layers = layers.groupBy("feature_class").agg(
        expr("bool_or(datasetid != '') AS has_dataset")
    )
    field_names = fields.select("feature_class", "name").distinct()
    name_counts = count_by(field_names, ["feature_class"], "names")
    published = _filter_published(_normalize_agency_fields(agency_fields))
    unmatched = lookup_join(
        published, field_names, ["feature_class", "name"], "left_anti"
    )
    reason = (
        when(isnull("has_dataset"), "untracked_layer")
        .when(~col("has_dataset"), "layer_without_dataset")
        .when(isnull("names"), "dataset_without_fields")
        .otherwise("unknown_field")
    )
    return lookup_join(
        unmatched,
        tracked_layers.join(name_counts, "feature_class", "left"),
        "feature_class",
    ).select(
        "row_no",
        "feature_class",
        expr("name AS field_name"),
        "field_definition",
        reason.alias("reason"),
    )
