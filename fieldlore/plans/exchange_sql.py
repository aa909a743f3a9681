"""DuckDB SQL equivalents of the export jobs in ``plans.exchange``."""

_ASCII_COLUMN_TEMPLATE = (
    "regexp_replace(coalesce({0}, ''), '[^[:ascii:]]', '', 'g') AS {0}"
)
_EXPORT_COLUMNS = (
    "columnid",
    "datasetid",
    "dataset_name",
    "field_name",
    "field_definition",
    "status",
)
_TEXT_COLUMNS = (
    "field_definition",
    "field_alias",
    "field_type_flag",
    "status",
    "date_last_changed",
    "nbeid",
)
_PATCH_COLUMNS = (*_TEXT_COLUMNS, "field_documented", "privateordeleted")

ASCII_DEFINITIONS = f"""
SELECT {", ".join(map(_ASCII_COLUMN_TEMPLATE.format, _EXPORT_COLUMNS))},
       coalesce(strftime(timezone('UTC', date_last_changed), '%m/%d/%Y'), '') AS date_last_changed
FROM master_dictionary
"""

SPARSE_PATCHES = f"""
SELECT *, {" + ".join(f"({name} IS NOT NULL)::INT" for name in _PATCH_COLUMNS)} AS cell_count
FROM (SELECT DISTINCT patch_no, field_documented, privateordeleted,
             {", ".join(f"nullif(nullif({n}, ''), ' ') AS {n}" for n in ("columnid", *_TEXT_COLUMNS))}
      FROM master_patches)
"""
