"""DuckDB SQL equivalents of the jobs in ``plans.master``."""

from fieldlore.plans.common_sql import (
    CURATED_STATUSES,
    IS_DOCUMENTED,
    FILLED_MASTER,
    MASTER_FLAG_COLUMNS,
    MASTER_TEXT_COLUMNS,
    RUN_TIME,
    coalesce_to_blank,
    parse_json_object,
    extract_json_string,
    last_non_blank,
    select_lookup_entries,
)
from fieldlore.plans.harvest_sql import ATTACHED_FILES

DATASET_OWNERS = f"""
WITH stewards AS (
    SELECT DISTINCT u_id AS datasetid, data_steward_email AS data_steward, data_steward_name
    FROM asset_inventory WHERE asset_type IN ('dataset', 'esri map', 'gis map')
), register AS (
    SELECT dataset_id AS datasetid, {last_non_blank("inventory_id", "i.row_no")} AS inventoryid,
           {last_non_blank("department_or_division", "i.row_no")} AS department_from_inventory,
           {last_non_blank("v", "(i.row_no, c.row_no)")} AS data_coordinator
    FROM dataset_inventory i
    LEFT JOIN {select_lookup_entries("coordinators")} c
      ON k = coalesce(department_or_division, '') AND is_primary = 'Yes'
    GROUP BY 1
), dictionaries AS (
    SELECT dataset_id AS datasetid, arg_max(attachment_url, attachment_no) AS attachment_url
    FROM (FROM ({ATTACHED_FILES}) WHERE data_dictionary_attached
          QUALIFY count(*) OVER (PARTITION BY dataset_id) = 1 OR attachment_url LIKE '%xlsx%')
    GROUP BY 1
)
SELECT datasetid, {coalesce_to_blank("data_steward", "data_steward_name", "inventoryid")},
       {coalesce_to_blank("department_from_inventory", "data_coordinator", "attachment_url")},
       dictionaries.attachment_url IS NOT NULL AS data_dictionary_attached
FROM (SELECT DISTINCT systemid AS datasetid FROM asset_fields WHERE systemid <> '')
LEFT JOIN stewards USING (datasetid)
LEFT JOIN register USING (datasetid)
LEFT JOIN dictionaries USING (datasetid)
"""


def _select_latest_values(**columns: str) -> str:
    return ", ".join(
        f"coalesce({last_non_blank(f'f.{column}', 'row_no')}, '') AS {alias}"
        for alias, column in columns.items()
    )


BUILT_MASTER = f"""
WITH fields AS (
    SELECT columnid,
           {_select_latest_values(datasetid="systemid", dataset_name="dataset_name", field_name="field_name")},
           {_select_latest_values(portal_field_type="field_type", field_type="field_render_type")},
           {_select_latest_values(api_key="field_api_name", field_definition="field_description")},
           {_select_latest_values(department_from_catalog="department")},
           arg_max(createdat, row_no) AS created_date,
           arg_max(rowsupdatedat, row_no) AS last_updt_dt_data
    FROM asset_fields f WHERE data_type IN ('tabular', 'geo') AND columnid <> '' AND systemid <> ''
    GROUP BY columnid
), terms AS (
    SELECT k AS term, arg_max(v, row_no) AS meaning FROM {select_lookup_entries("global_field_defs")} GROUP BY k
), spellings AS (
    SELECT k AS field_name, arg_max(v, row_no) AS term FROM {select_lookup_entries("global_fields")}
    WHERE v IN (SELECT term FROM terms) GROUP BY k
), departments AS (
    SELECT k AS department_from_catalog, arg_max(v, row_no) AS proper
    FROM {select_lookup_entries("department_lookup")} GROUP BY k
), joined AS (
    SELECT *, coalesce(nullif(department_from_inventory, ''), proper, '') AS department
    FROM fields JOIN ({DATASET_OWNERS}) USING (datasetid)
    LEFT JOIN departments USING (department_from_catalog)
    LEFT JOIN spellings USING (field_name) LEFT JOIN terms USING (term)
)
SELECT columnid, datasetid, dataset_name, inventoryid, field_name, portal_field_type, field_type,
       api_key, field_definition, coalesce(term, '') AS field_alias,
       term IS NOT NULL AS global_field,
       coalesce(meaning, '') AS global_field_definition,
       term IS NOT NULL OR field_definition <> '' AS field_documented,
       term IS NOT NULL OR data_dictionary_attached
           OR data_steward IN (SELECT k FROM {select_lookup_entries("excluded_stewards")} WHERE k <> '')
           OR department IN (SELECT k FROM {select_lookup_entries("excluded_departments")} WHERE k <> '')
           AS do_not_process,
       false AS privateordeleted, data_steward, data_steward_name, department_from_inventory,
       department_from_catalog, department, data_coordinator, attachment_url,
       data_dictionary_attached,
       'http://data.example.org/resource/' || datasetid AS open_data_portal_url,
       created_date, last_updt_dt_data
FROM joined
"""

_PRESERVED_COLUMNS = ("field_definition", "field_type_flag", "status", "nbeid")
_REBUILT_TEXT_COLUMNS = [
    name
    for name in MASTER_TEXT_COLUMNS
    if name not in (*_PRESERVED_COLUMNS, "global_field_definition")
]
_REBUILT_TIMESTAMP_COLUMNS = ("created_date", "last_updt_dt_data")
_REBUILT_COLUMNS = (
    *_REBUILT_TEXT_COLUMNS,
    "global_field_definition",
    *MASTER_FLAG_COLUMNS,
    *_REBUILT_TIMESTAMP_COLUMNS,
)

REBUILD_PATCH = f"""
SELECT * EXCLUDE (field_definition) REPLACE (
    {", ".join(f"nullif({name}, '') AS {name}" for name in _REBUILT_TEXT_COLUMNS)},
    if(global_field, nullif(global_field_definition, ''), '') AS global_field_definition)
FROM ({BUILT_MASTER})
"""

UPDATED_MASTER = f"""
SELECT * REPLACE ({coalesce_to_blank(*MASTER_TEXT_COLUMNS)}) FROM (
    SELECT columnid, {", ".join(f"coalesce(p.{name}, m.{name}) AS {name}" for name in _REBUILT_COLUMNS)},
           {", ".join(_PRESERVED_COLUMNS)}, date_last_changed
    FROM master_dictionary m FULL JOIN ({REBUILD_PATCH}) p USING (columnid))
"""

MIGRATION_OUTCOMES = f"""
WITH answers AS (
    SELECT requested_id, {parse_json_object("body")} AS doc FROM api_documents
    WHERE endpoint = 'migrations' AND http_status = 200
    QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY requested_id)
)
SELECT datasetid,
       CASE WHEN requested_id IS NULL THEN 'failed' WHEN doc IS NULL THEN 'malformed'
            WHEN {extract_json_string("doc", "$.nbeId")} <> '' THEN 'migrated'
            ELSE 'not_migrated' END AS outcome,
       coalesce({extract_json_string("doc", "$.nbeId")}, '') AS nbeid
FROM (SELECT DISTINCT datasetid FROM master_dictionary WHERE datasetid <> '')
LEFT JOIN answers ON requested_id = datasetid
"""

MAINTAINED_MASTER = f"""
WITH children AS (
    SELECT systemid AS datasetid, {last_non_blank("childview", "row_no")} AS child
    FROM asset_fields GROUP BY 1
)
SELECT columnid, datasetid,
       if(datasetid = '', m.nbeid, coalesce(child, nullif(moved.nbeid, ''), datasetid)) AS nbeid,
       if({IS_DOCUMENTED}, true, field_documented) AS field_documented
FROM ({FILLED_MASTER}) m
LEFT JOIN children USING (datasetid) LEFT JOIN ({MIGRATION_OUTCOMES}) moved USING (datasetid)
WHERE columnid IN (SELECT columnid FROM asset_fields)
"""

SYNCED_MASTER = f"""
WITH portal AS (
    SELECT columnid, true AS present, {last_non_blank("field_description", "row_no")} AS description
    FROM asset_fields GROUP BY 1
), judged AS (
    SELECT *, datasetid <> '#N/A' AND status NOT IN {CURATED_STATUSES} AS eligible,
           eligible AND description IS NOT NULL AS copied
    FROM ({FILLED_MASTER}) LEFT JOIN portal USING (columnid)
)
SELECT columnid, if(copied, description, field_definition) AS field_definition,
       if(copied, 'Entered on Portal', status) AS status,
       if(copied, {RUN_TIME}, date_last_changed) AS date_last_changed,
       if(copied, true, field_documented) AS field_documented,
       if(eligible AND present IS NULL, true, privateordeleted) AS privateordeleted
FROM judged
"""

PUBLIC_DICTIONARY = f"""
SELECT columnid, datasetid, inventoryid, open_data_portal_url,
       if(department = '', department_from_catalog, department) AS department,
       dataset_name, field_name, field_alias, field_type, api_key,
       coalesce(nullif(global_field_definition, ''), field_definition) AS field_definition,
       field_type_flag, data_dictionary_attached, {IS_DOCUMENTED} AS field_documented, attachment_url
FROM ({FILLED_MASTER}) WHERE NOT privateordeleted
"""
