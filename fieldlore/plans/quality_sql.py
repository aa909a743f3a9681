"""DuckDB SQL equivalents of the results of ``plans.quality``."""

from fieldlore.plans.common_sql import (
    IS_DOCUMENTED,
    DONE_STATUSES,
    FILLED_MASTER,
    normalize_text,
    select_lookup_entries,
)
from fieldlore.plans.master_sql import BUILT_MASTER, PUBLIC_DICTIONARY


def _build_key_profile_query(input_name: str, source: str, key: str) -> str:
    return f"""
    SELECT '{input_name}' AS input_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS blank_key_rows,
           count(id) AS distinct_keys, count(id) FILTER (n > 1) AS repeated_keys,
           coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_key
    FROM (SELECT nullif({key}, '') AS id, count(*) AS n FROM {source} GROUP BY 1)"""


KEY_PROFILES = " UNION ALL ".join(
    [
        _build_key_profile_query("catalog_views", "catalog_views", "view_id"),
        _build_key_profile_query("asset_fields", "asset_fields", "columnid"),
        _build_key_profile_query("asset_inventory", "asset_inventory", "u_id"),
        _build_key_profile_query(
            "dataset_inventory", "dataset_inventory", "dataset_id"
        ),
        _build_key_profile_query("master_dictionary", "master_dictionary", "columnid"),
        *[
            _build_key_profile_query(name, select_lookup_entries(name), "k")
            for name in (
                "department_lookup",
                "coordinators",
                "global_fields",
                "global_field_defs",
            )
        ],
    ]
)

_VIOLATION_CONDITIONS = {
    "bad_id": "columnid <> datasetid || '_' || api_key",
    "missing_flag": "do_not_process IS NULL OR global_field IS NULL OR privateordeleted IS NULL",
    "unknown_status": f"status NOT IN ('', 'For Review by Steward') AND status NOT IN {DONE_STATUSES}",
    "unknown_type": f"field_type = '' OR field_type NOT IN (SELECT k FROM {select_lookup_entries('field_types')})",
    "complete_without_definition": "status = 'Complete' AND field_definition = ''",
    "wrong_documented_flag": f"coalesce(field_documented, false) <> {IS_DOCUMENTED}",
    "attachment_without_url": "data_dictionary_attached AND attachment_url = ''",
}

INTEGRITY_VIOLATIONS = f"WITH m AS ({FILLED_MASTER}) " + " UNION ALL ".join(
    f"SELECT columnid, '{name}' AS problem, data_steward FROM m WHERE {condition}"
    for name, condition in _VIOLATION_CONDITIONS.items()
)

INVENTORY_GAPS = """
WITH c AS (
    SELECT view_id AS datasetid, true AS c FROM catalog_views
    QUALIFY hit_no = max(hit_no) OVER (PARTITION BY view_id)
        AND view_type IN ('tabular', 'geo') AND flags IS NOT NULL
), a AS (
    SELECT DISTINCT u_id AS datasetid, true AS a FROM asset_inventory
    WHERE asset_type IN ('dataset', 'esri map', 'gis map') AND derived_view = 'false'
), r AS (SELECT DISTINCT dataset_id AS datasetid, true AS r FROM dataset_inventory),
m AS (SELECT datasetid, count(*) AS n FROM master_dictionary GROUP BY 1)
SELECT datasetid, c.c IS NOT NULL AS in_catalog, a.a IS NOT NULL AS in_assets,
       r.r IS NOT NULL AS in_register, n IS NOT NULL AS in_master, coalesce(n, 0) AS master_fields
FROM c FULL JOIN a USING (datasetid) FULL JOIN r USING (datasetid) FULL JOIN m USING (datasetid)
WHERE datasetid NOT IN ('', '#N/A') AND NOT (in_catalog AND in_assets AND in_register AND in_master)
"""

UNMAPPED_DEPARTMENTS = f"""
SELECT *, coalesce((
    SELECT arg_max(v, row_no) FROM {select_lookup_entries("department_lookup")}
    WHERE v <> '' AND {normalize_text("k")} = nullif({normalize_text("spelling")}, '')
), '') AS suggested_department
FROM (SELECT department_from_catalog AS spelling, count(DISTINCT datasetid) AS dataset_count,
             count(*) AS field_count
      FROM ({BUILT_MASTER}) WHERE department = '' AND department_from_catalog <> '' GROUP BY 1)
"""

DOCUMENTATION_COVERAGE = f"""
WITH public AS (
    SELECT if(department = '', department_from_catalog, department) AS unit, data_steward AS person,
           datasetid,
           CASE WHEN global_field THEN 'global' WHEN field_definition <> '' THEN 'defined'
                WHEN data_dictionary_attached THEN 'attached' END AS means
    FROM ({FILLED_MASTER}) WHERE NOT privateordeleted
)
SELECT CASE WHEN unit IS NULL THEN 'all' WHEN person IS NULL THEN 'department'
            ELSE 'steward' END AS grain,
       coalesce(unit, '') AS department, coalesce(person, '') AS data_steward,
       count(DISTINCT datasetid) AS dataset_count, count(*) AS field_count,
       count(*) FILTER (means = 'global') AS global_fields,
       count(*) FILTER (means = 'defined') AS defined_fields,
       count(*) FILTER (means = 'attached') AS attached_fields,
       count(*) - count(means) AS undocumented_fields, count(means) / count(*) AS documented_share
FROM public GROUP BY ROLLUP (unit, person) HAVING count(*) > 0
"""

MOST_UNDOCUMENTED = f"""
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY undocumented_fields DESC, datasetid))
           ::INT AS place,
       datasetid, field_count, undocumented_fields
FROM (SELECT department, datasetid, count(*) AS field_count,
             count(*) FILTER (NOT field_documented) AS undocumented_fields
      FROM ({PUBLIC_DICTIONARY}) WHERE datasetid NOT IN ('', '#N/A') GROUP BY 1, 2)
WHERE undocumented_fields > 0 QUALIFY place <= 10
"""

FREQUENT_DEFINITIONS = f"""
SELECT {normalize_text("field_definition")} AS definition_text, count(*) AS estimated_fields
FROM master_dictionary WHERE definition_text <> '' GROUP BY 1
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""
