"""DuckDB SQL equivalents of the results of ``plans.previews``.

The rebuild patch query is in ``master_sql``.
"""

from fieldlore.plans.common_sql import (
    CURATED_STATUSES,
    IS_DOCUMENTED,
    FILLED_MASTER,
    MASTER_FLAG_COLUMNS,
    MASTER_TEXT_COLUMNS,
    RUN_TIME,
    last_non_blank,
)
from fieldlore.plans.master_sql import BUILT_MASTER, MIGRATION_OUTCOMES, UPDATED_MASTER


def _cells(table: str, value_column: str) -> str:
    columns = (*MASTER_TEXT_COLUMNS, *MASTER_FLAG_COLUMNS)
    select_list = ", ".join(
        f"coalesce({name}::VARCHAR, '') AS {name}" for name in columns
    )
    return f"""(
        UNPIVOT (SELECT columnid, {select_list} FROM {table}) ON COLUMNS(* EXCLUDE (columnid))
        INTO NAME column_name VALUE {value_column})"""


CHANGED_CELLS = f"""
SELECT columnid, column_name, old_value, new_value,
       CASE WHEN old_value = '' THEN 'filled' WHEN new_value = '' THEN 'cleared'
            ELSE 'replaced' END AS change_kind
FROM {_cells("master_dictionary", "old_value")}
JOIN {_cells(f"({UPDATED_MASTER})", "new_value")} USING (columnid, column_name)
WHERE old_value <> new_value
"""

STALE_FIELDS = f"""
SELECT columnid, datasetid, field_name, data_steward, status, field_definition
FROM ({FILLED_MASTER}) ANTI JOIN asset_fields USING (columnid)
"""

CHANGED_BACKEND_IDS = f"""
WITH children AS (
    SELECT systemid AS datasetid, {last_non_blank("childview", "row_no")} AS child
    FROM asset_fields GROUP BY 1
),
resolved AS (
    SELECT columnid, m.nbeid AS stored, coalesce(child, nullif(moved.nbeid, ''), datasetid) AS nbeid
    FROM master_dictionary m JOIN ({MIGRATION_OUTCOMES}) moved USING (datasetid)
    LEFT JOIN children USING (datasetid)
)
SELECT columnid, nbeid FROM resolved WHERE nbeid IS DISTINCT FROM stored
"""

UNFLAGGED_FIELDS = f"""
SELECT columnid, true AS field_documented FROM master_dictionary m
WHERE {IS_DOCUMENTED} AND m.field_documented IS NOT TRUE
"""

PORTAL_PATCH = f"""
WITH portal AS (
    SELECT columnid, true AS present, {last_non_blank("field_description", "row_no")} AS description
    FROM asset_fields GROUP BY 1
)
SELECT columnid, description AS field_definition,
       if(present, 'Entered on Portal', NULL) AS status,
       if(present, {RUN_TIME}, NULL) AS date_last_changed,
       present AS field_documented, if(present, NULL, true) AS privateordeleted
FROM ({FILLED_MASTER}) m LEFT JOIN portal USING (columnid)
WHERE datasetid <> '#N/A' AND m.status NOT IN {CURATED_STATUSES}
  AND (present IS NULL OR description IS NOT NULL)
"""

_CURATED_FIELDS = f"FROM ({FILLED_MASTER}) WHERE status IN {CURATED_STATUSES} AND field_definition <> ''"

OUTDATED_DEFINITIONS = rf"""
SELECT columnid, m.data_steward, m.field_definition, m.field_name AS old_name,
       b.field_name AS new_name, m.field_type AS old_type, b.field_type AS new_type
FROM ({_CURATED_FIELDS}) m JOIN ({BUILT_MASTER}) b USING (columnid)
WHERE nullif(regexp_replace(lower(old_name), '[^\pL\pN]', '', 'g'), '')
      <> nullif(regexp_replace(lower(new_name), '[^\pL\pN]', '', 'g'), '')
   OR nullif(old_type, '') <> nullif(new_type, '')
"""

OVERWRITTEN_DEFINITIONS = f"""
WITH deciding AS (
    SELECT DISTINCT columnid, field_definition AS new_definition, patch_no, job_name
    FROM master_patches WHERE columnid <> '' AND field_definition IS NOT NULL
    QUALIFY patch_no = max(patch_no) OVER (PARTITION BY columnid)
)
SELECT deciding.*, data_steward, status, field_definition AS old_definition
FROM ({_CURATED_FIELDS}) JOIN deciding USING (columnid) WHERE new_definition <> field_definition
"""
