"""Compare the data dictionaries attached to datasets with the fields in the master table.

A sheet row matches a master row if both have the same dataset and the same normalised, non-empty
name. Both sides can contain duplicate names, so one side is always aggregated to one row per name
before the join. ``workbooks`` and ``entries`` are the outputs of ``filter_usable_workbooks`` and
``get_dataset_entries``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from fieldlore.functions import rules
from fieldlore.functions.portal import attachment_file_name, has_extension
from fieldlore.functions.text import normalize_key
from fieldlore.operators.frames import count_by, distinct_keys, fill_blanks, repeat_rows
from fieldlore.operators.joins import lookup_join, tiled_join
from fieldlore.operators.master import filter_master_by_scope
from fieldlore.operators.similarity import match_within_two_edits
from fieldlore.scratch import materialize

ATTACHMENT_KEY = ["datasetid", "dataset_name", "attachment_url"]
FIELD_KEY = ["datasetid", "name"]


def build_attachment_worklist(master: DataFrame) -> DataFrame:
    """Return the attached dictionaries referenced by the master, each with its ``field_count``."""
    attached = filter_master_by_scope(master, "valid").where("data_dictionary_attached")
    return count_by(attached, ATTACHMENT_KEY, "field_count")


def classify_attachments(worklist: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``file_kind``: a usable ``xlsx``, a ``pdf``, or ``other``."""
    usable = accepted.selectExpr("download_url AS attachment_url", "true AS usable")
    file_kind = (
        when(has_extension("file_name", "xlsx") & col("usable"), "xlsx")
        .when(has_extension("file_name", "pdf"), "pdf")
        .otherwise("other")
    )
    return (
        lookup_join(worklist, usable, "attachment_url")
        .withColumn("file_name", attachment_file_name("attachment_url"))
        .withColumn("file_kind", file_kind)
        .drop("usable")
    )


def filter_usable_workbooks(classified: DataFrame) -> DataFrame:
    """Return the attachments whose sheet could be read."""
    return classified.where("file_kind = 'xlsx'").select(*ATTACHMENT_KEY)


def get_dataset_entries(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the template rows of each dataset's workbooks, with a normalised field ``name``."""
    normalized_rows = sheet_rows.select(
        expr("download_url AS attachment_url"),
        "sheet_row",
        normalize_key("field_name").alias("name"),
        "field_definition",
    )
    return tiled_join(workbooks, normalized_rows, ["attachment_url"])


def select_comparison_fields(master: DataFrame, attachments: DataFrame) -> DataFrame:
    """Select the master columns needed for comparison, for the datasets in ``attachments``."""
    fields = fill_blanks(
        master, "datasetid", "dataset_name", "columnid", "field_name", "status"
    )
    return lookup_join(
        fields, distinct_keys(attachments, "datasetid"), "datasetid", "left_semi"
    )


def _select_normalized_fields(master: DataFrame, *columns: str) -> DataFrame:
    name = normalize_key("field_name").alias("name")
    return fill_blanks(master.select("datasetid", name, *columns))


def get_attachment_definitions(master: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``columnid``, ``status`` and the last sheet ``field_definition`` per matched field."""
    last_definition = max_by("field_definition", struct("attachment_url", "sheet_row"))
    definitions = (
        entries.where("name != '' AND field_definition != ''")
        .groupBy(*FIELD_KEY)
        .agg(last_definition.alias("field_definition"))
    )
    matched = lookup_join(
        _select_normalized_fields(master, "columnid", "status"),
        definitions,
        FIELD_KEY,
        "inner",
    )
    return matched.select("columnid", "status", "field_definition")


def match_attachment_fields(
    master: DataFrame, entries: DataFrame, updated_at: datetime
) -> DataFrame:
    """Build a patch that applies sheet definitions to incomplete fields and marks them complete."""
    definitions = get_attachment_definitions(master, entries).where(
        col("status") != rules.COMPLETE
    )
    return definitions.select(
        "columnid",
        "field_definition",
        *rules.status_update_columns(rules.COMPLETE, updated_at),
    )


def _count_entries(entries: DataFrame) -> DataFrame:
    """Count the sheet rows, and those without a definition, per workbook and name."""
    return entries.groupBy(*ATTACHMENT_KEY, "name").agg(
        expr("count(1) AS sheet_rows"),
        expr("count_if(field_definition = '') AS undefined_rows"),
    )


def find_definition_gaps(
    master: DataFrame, workbooks: DataFrame, entries: DataFrame, global_names: DataFrame
) -> DataFrame:
    """Find the non-global fields that any workbook of their dataset omits or leaves undefined.

    ``omitted_by`` counts the workbooks without the field, and ``undefined_rows`` counts the sheet
    rows that list it without a definition. Both are derived from counts per name, which avoids
    joining every field to every workbook of its dataset.
    """
    workbook_counts = count_by(workbooks, ["datasetid"], "workbooks")
    entry_counts = (
        _count_entries(entries.where("name != ''"))
        .groupBy(*FIELD_KEY)
        .agg(
            expr("count(1) AS listed_by"), expr("sum(undefined_rows) AS undefined_rows")
        )
    )
    fields = lookup_join(
        _select_normalized_fields(master, "columnid", "dataset_name"),
        workbook_counts,
        "datasetid",
        "inner",
    )
    local_fields = lookup_join(fields, global_names, "name", "left_anti")
    gap_counts = lookup_join(local_fields, entry_counts, FIELD_KEY).selectExpr(
        "columnid",
        "datasetid",
        "dataset_name",
        "name AS field_name",
        "workbooks - coalesce(listed_by, 0) AS omitted_by",
        "coalesce(undefined_rows, 0) AS undefined_rows",
    )
    return gap_counts.where("omitted_by > 0 OR undefined_rows > 0")


def only_in_master(gaps: DataFrame) -> DataFrame:
    """Explode ``find_definition_gaps`` output into one row per omission or undefined sheet row."""
    field_columns = gaps.drop("omitted_by", "undefined_rows").columns
    unpivot_expr = (
        "stack(2, false, omitted_by, true, undefined_rows) AS (in_sheet, times)"
    )
    return repeat_rows(gaps.selectExpr(*field_columns, unpivot_expr), "times")


def only_in_attachment(
    master: DataFrame, entries: DataFrame, global_names: DataFrame
) -> DataFrame:
    """Return the non-global sheet rows that match no field in their dataset."""
    local_entries = lookup_join(entries, global_names, "name", "left_anti")
    master_keys = _select_normalized_fields(master).where("name != ''").distinct()
    unmatched = lookup_join(local_entries, master_keys, FIELD_KEY, "left_anti")
    return unmatched.selectExpr(*ATTACHMENT_KEY, "sheet_row", "name AS field_name")


def match_report(
    master: DataFrame, workbooks: DataFrame, entries: DataFrame, global_names: DataFrame
) -> DataFrame:
    """Compute match counts per workbook and dataset. Only ``matched_cnt`` includes global names."""
    global_flags = global_names.withColumn("is_global", lit(True))
    field_counts = count_by(_select_normalized_fields(master), FIELD_KEY, "fields")
    dataset_totals = (
        lookup_join(field_counts, global_flags, "name")
        .groupBy("datasetid")
        .agg(expr("sum(if(is_global, 0, fields)) AS local_fields"))
    )
    workbook_totals = (
        lookup_join(
            lookup_join(_count_entries(entries), global_flags, "name"),
            field_counts,
            FIELD_KEY,
        )
        .withColumn("fields", expr("if(name = '', 0, coalesce(fields, 0))"))
        .groupBy(*ATTACHMENT_KEY)
        .agg(
            expr("sum(fields * sheet_rows) AS matched_cnt"),
            expr("sum(if(is_global, 0, fields)) AS listed_fields"),
            expr("sum(if(is_global, 0, fields * undefined_rows)) AS undefined_pairs"),
            expr("sum(if(is_global OR fields > 0, 0, sheet_rows)) AS only_in_attached"),
            expr("sum(if(is_global, 0, sheet_rows)) AS tot_fields_in_attch"),
        )
    )
    report = lookup_join(workbooks, dataset_totals, "datasetid").join(
        workbook_totals, ATTACHMENT_KEY, "left"
    )
    return report.na.fill(0).selectExpr(
        *ATTACHMENT_KEY,
        "matched_cnt",
        "local_fields - listed_fields + undefined_pairs AS only_in_master",
        "only_in_attached",
        "local_fields AS tot_fields_in_master",
        "tot_fields_in_attch",
    )


def find_fuzzy_matches(master: DataFrame, entries: DataFrame) -> DataFrame:
    """For each unmatched field, find the closest defined, unmatched entry within two edits."""
    entry_expr = "if(field_definition = '', NULL, struct(attachment_url, sheet_row, field_definition))"
    sheet_fields = entries.groupBy(*FIELD_KEY).agg(
        expr(f"min({entry_expr}) AS entry"), expr("true AS in_sheet")
    )
    master_fields = (
        _select_normalized_fields(master).distinct().withColumn("in_master", lit(True))
    )
    unmatched = materialize(
        master_fields.join(sheet_fields, FIELD_KEY, "full")
        .where(
            "name != '' AND (in_sheet IS NULL OR (in_master IS NULL AND entry IS NOT NULL))"
        )
        .withColumnRenamed("datasetid", "group")
    )
    master_only = unmatched.where("in_master")
    sheet_only = unmatched.where("in_sheet")
    pairs = match_within_two_edits(
        master_only.select("group", "name"), sheet_only.select("group", "name")
    )
    candidates = sheet_only.selectExpr("group", "name AS right_name", "entry")
    best_matches = (
        lookup_join(pairs, candidates, ["group", "right_name"])
        .groupBy(expr("group AS datasetid"), expr("left_name AS name"))
        .agg(expr("min(struct(distance, entry, right_name)) AS best"))
    )
    return lookup_join(
        _select_normalized_fields(master, "columnid"), best_matches, FIELD_KEY, "inner"
    ).selectExpr(
        "columnid",
        "datasetid",
        "name AS field_name",
        "best.right_name AS sheet_name",
        "best.distance AS edit_distance",
        "best.entry.field_definition AS field_definition",
    )


def find_unused_workbooks(attachments: DataFrame, worklist: DataFrame) -> DataFrame:
    """Find the catalog's ``.xlsx`` attachments that the master does not use as dictionaries."""
    catalog_workbooks = (
        attachments.where(has_extension("attachment_url", "xlsx"))
        .groupBy(expr("dataset_id AS datasetid"), "dataset_name", "attachment_url")
        .agg(expr("bool_or(data_dictionary_attached) AS named_as_dictionary"))
    )
    used_keys = worklist.select("datasetid", "attachment_url").distinct()
    return catalog_workbooks.join(used_keys, used_keys.columns, "left_anti")


def count_definable_fields(master: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the dataset fields that each workbook defines, and how many are still undocumented."""
    workbook_columns = entries.drop("sheet_row", "name", "field_definition").columns
    defined_entries = entries.where("name != '' AND field_definition != ''").select(
        *workbook_columns, "name"
    )
    flagged_master = master.withColumn(
        "lacking", ~rules.is_documented(count_attachments=False)
    )
    field_counts = (
        _select_normalized_fields(flagged_master, "lacking")
        .groupBy(*FIELD_KEY)
        .agg(expr("count(1) AS fields"), expr("count_if(lacking) AS lacking"))
    )
    return (
        lookup_join(defined_entries.distinct(), field_counts, FIELD_KEY, "inner")
        .groupBy(*workbook_columns)
        .agg(
            expr("sum(fields) AS matched_fields"),
            expr("sum(lacking) AS undefined_fields"),
        )
    )
