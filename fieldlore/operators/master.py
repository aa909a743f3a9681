"""Build the master dictionary with each field's owners, glossary term and documentation status.

Dataset metadata is first aggregated to one row per dataset. The field table, which is by far the
largest input, is then joined to it once, so the join cannot fan out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, max_by, when

from fieldlore.functions import rules
from fieldlore.functions.portal import resource_url
from fieldlore.functions.text import (
    first_non_blank,
    is_not_blank,
    last_non_blank,
    null_to_empty,
)
from fieldlore.operators import lookups as lists
from fieldlore.operators.frames import (
    fill_blanks,
    filter_values,
    rename,
    blanks_to_null,
    union_all,
)
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.patches import collapse_patches

# Maps field table column names to master column names.
FIELD_COLUMNS = {
    "systemid": "datasetid",
    "dataset_name": "dataset_name",
    "department": "department_from_catalog",
    "field_name": "field_name",
    "field_type": "portal_field_type",
    "field_render_type": "field_type",
    "field_api_name": "api_key",
    "field_description": "field_definition",
    "createdat": "created_date",
    "rowsupdatedat": "last_updt_dt_data",
}
OWNER_COLUMNS = (
    "data_steward",
    "data_steward_name",
    "inventoryid",
    "department_from_inventory",
    "data_coordinator",
    "attachment_url",
)
BUILT_COLUMNS = """
    columnid datasetid dataset_name inventoryid field_name portal_field_type field_type api_key
    field_definition field_alias global_field global_field_definition
    field_documented do_not_process privateordeleted data_steward data_steward_name
    department_from_inventory department_from_catalog department data_coordinator
    attachment_url data_dictionary_attached open_data_portal_url created_date last_updt_dt_data
""".split()
PUBLIC_COLUMNS = """
    columnid datasetid inventoryid open_data_portal_url department dataset_name
    field_name field_alias field_type api_key field_definition field_type_flag
    data_dictionary_attached field_documented attachment_url
""".split()

_SCOPE_FILTERS = {
    "valid": rules.is_valid,
    "public": rules.is_public,
    "editable": rules.is_editable,
    "assignable": rules.is_assignable,
}


def filter_master_by_scope(master: DataFrame, scope: str) -> DataFrame:
    """Return the ``valid``, ``public``, ``editable`` or ``assignable`` rows.

    Null strings are replaced with ``''``.
    """
    return fill_blanks(master.where(_SCOPE_FILTERS[scope]()))


def get_dataset_stewards(assets: DataFrame) -> DataFrame:
    """Return the data steward of each dataset or map asset."""
    datasets = filter_values(assets, "asset_type", rules.DATASET_ASSET_TYPES)
    return datasets.selectExpr(
        "u_id AS datasetid", "data_steward_email AS data_steward", "data_steward_name"
    ).distinct()


def attach_coordinators(inventory: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the latest inventory id, department and primary coordinator per inventory dataset."""
    entries = inventory.where(is_not_blank("dataset_id")).withColumn(
        "department", null_to_empty("department_or_division")
    )
    return (
        lookup_join(entries, lists.get_primary_coordinators(lookups), "department")
        .groupBy(expr("dataset_id AS datasetid"))
        .agg(
            last_non_blank("inventory_id", "row_no").alias("inventoryid"),
            last_non_blank("department", "row_no").alias("department_from_inventory"),
            last_non_blank("data_coordinator", "row_no").alias("data_coordinator"),
        )
    )


def choose_attachments(attachments: DataFrame) -> DataFrame:
    """Select each dataset's data dictionary. If it has several, use the last workbook, if any."""
    workbook_position = when(
        col("attachment_url").contains("xlsx"), col("attachment_no")
    )
    selected_url = when(count("*") == 1, F.max("attachment_url")).otherwise(
        max_by("attachment_url", workbook_position)
    )
    return (
        attachments.where("data_dictionary_attached")
        .groupBy(expr("dataset_id AS datasetid"))
        .agg(selected_url.alias("attachment_url"))
        .dropna(subset="attachment_url")
    )


def build_dataset_owners(
    assets: DataFrame, inventory: DataFrame, attachments: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row of ``OWNER_COLUMNS`` for each dataset found in any metadata source."""
    sources = [
        get_dataset_stewards(assets),
        attach_coordinators(inventory, lookups),
        choose_attachments(attachments),
    ]
    agg_exprs = [expr(f"max({name}) AS {name}") for name in OWNER_COLUMNS]
    return union_all(sources).groupBy("datasetid").agg(*agg_exprs)


def with_owners(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``OWNER_COLUMNS`` and ``data_dictionary_attached``, filling null strings with ``''``."""
    joined = lookup_join(rows, owners, "datasetid")
    return fill_blanks(
        joined.withColumn("data_dictionary_attached", isnotnull("attachment_url"))
    )


def fields_without_ids(fields: DataFrame) -> DataFrame:
    """Return the field rows excluded from the master because their field or dataset id is blank."""
    return fields.where(~(is_not_blank("columnid") & is_not_blank("systemid")))


def build_master_base(fields: DataFrame) -> DataFrame:
    """Deduplicate to one row per dataset field, keeping each column's latest non-blank value."""
    valid_fields = filter_values(fields, "data_type", rules.DATASET_VIEW_TYPES).where(
        is_not_blank("columnid") & is_not_blank("systemid")
    )
    renamed = rename(
        valid_fields.select("columnid", "row_no", *FIELD_COLUMNS), FIELD_COLUMNS
    )
    return fill_blanks(
        collapse_patches(blanks_to_null(renamed), "columnid", "row_no").drop("row_no")
    )


def resolve_department(master: DataFrame, lookups: DataFrame) -> DataFrame:
    """Set ``department`` from the inventory, falling back to the catalog value's canonical name."""
    spellings = lists.entries(lookups, "department_lookup")
    canonical_names = lists.get_latest_entries(
        spellings, "department_from_catalog", "department"
    )
    return lookup_join(
        master.drop("department"), canonical_names, "department_from_catalog"
    ).withColumn(
        "department", first_non_blank("department_from_inventory", "department")
    )


def tag_global_fields(master: DataFrame, lookups: DataFrame) -> DataFrame:
    """Tag fields with their glossary term and its definition, matching on the exact field name."""
    definitions = lists.get_term_definitions(lookups)
    with_terms = lookup_join(
        master, lists.get_term_spellings(lookups, definitions), "field_name"
    )
    tags = {
        "global_field": isnotnull("term"),
        "field_alias": null_to_empty("term"),
        "global_field_definition": null_to_empty("term_definition"),
    }
    return (
        lookup_join(with_terms, definitions, "term")
        .withColumns(tags)
        .drop("term", "term_definition")
    )


def flag_do_not_process(master: DataFrame, lookups: DataFrame) -> DataFrame:
    """Set ``do_not_process`` on fields that are excluded from steward review."""
    flagged = master.withColumn(
        "do_not_process",
        rules.is_set("global_field") | rules.is_set("data_dictionary_attached"),
    )
    exclusions = {
        "data_steward": "excluded_stewards",
        "department": "excluded_departments",
    }
    for column, list_name in exclusions.items():
        excluded = lists.get_lookup_keys(lookups, list_name, column).withColumn(
            "_listed", lit(True)
        )
        flagged = (
            lookup_join(flagged, excluded, column)
            .withColumn("do_not_process", expr("do_not_process OR _listed IS NOT NULL"))
            .drop("_listed")
        )
    return flagged


def flag_documented(master: DataFrame, count_attachments: bool = True) -> DataFrame:
    """Recompute ``field_documented``, overwriting the stored value."""
    return master.withColumn("field_documented", rules.is_documented(count_attachments))


def build_master(
    fields: DataFrame, owners: DataFrame, lookups: DataFrame, host: str
) -> DataFrame:
    """Build the master from portal metadata and lookup lists, before curated text is applied."""
    master = with_owners(build_master_base(fields), owners)
    master = tag_global_fields(resolve_department(master, lookups), lookups)
    master = flag_do_not_process(
        flag_documented(master, count_attachments=False), lookups
    )
    portal_columns = {
        "open_data_portal_url": resource_url(host, "datasetid"),
        "privateordeleted": lit(False),
    }
    return master.withColumns(portal_columns).selectExpr(*BUILT_COLUMNS)


def build_master_patch(rebuilt_master: DataFrame) -> DataFrame:
    """Convert a rebuilt master to a patch that preserves curated text.

    The patch omits blank values and ``field_definition``. The only value it clears is the glossary
    definition of a non-global field.
    """
    glossary_text = expr("if(global_field, global_field_definition, '')")
    return blanks_to_null(rebuilt_master.drop("field_definition")).withColumn(
        "global_field_definition", glossary_text
    )


def find_changed_cells(master: DataFrame, patch: DataFrame) -> DataFrame:
    """Return one row per string or boolean value that ``patch`` would change in existing fields."""
    column_names = [
        name
        for name, dtype in patch.dtypes
        if dtype in ("string", "boolean") and name != "columnid"
    ]
    stack_args = ", ".join(
        f"'{name}', coalesce(string(stored.{name}), ''), string(patch.{name})"
        for name in column_names
    )
    return (
        master.alias("stored")
        .join(patch.alias("patch"), "columnid")
        .selectExpr(
            "columnid",
            f"stack({len(column_names)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where("old_value != new_value")
        .selectExpr(
            "*",
            "CASE '' WHEN old_value THEN 'filled' WHEN new_value THEN 'cleared' ELSE 'replaced' END"
            " AS change_kind",
        )
    )


def build_public_dictionary(master: DataFrame) -> DataFrame:
    """Return public rows without personal names, preferring glossary over field definitions."""
    display_columns = {
        "field_definition": first_non_blank(
            "global_field_definition", "field_definition"
        ),
        "department": first_non_blank("department", "department_from_catalog"),
    }
    return (
        filter_master_by_scope(master, "public")
        .withColumns(display_columns)
        .selectExpr(*PUBLIC_COLUMNS)
    )
