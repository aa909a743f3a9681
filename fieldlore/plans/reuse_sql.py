"""Brute-force DuckDB SQL equivalents of the results of ``plans.reuse``."""

from fieldlore.plans.common_sql import (
    ASSIGNABLE_FIELDS,
    CURATED_STATUSES,
    DONE_STATUSES,
    FILLED_MASTER,
    normalize_text,
    select_lookup_entries,
)

_NORMALIZED_NAME = normalize_text("field_name")

GLOSSARY_USAGE = f"""
WITH terms AS (SELECT DISTINCT k AS term FROM {select_lookup_entries("global_field_defs")} WHERE k <> ''),
spellings AS (
    SELECT k, arg_max(v, row_no) AS term FROM {select_lookup_entries("global_fields")}
    WHERE k <> '' AND v IN (FROM terms) GROUP BY k
), public AS (FROM ({FILLED_MASTER}) WHERE NOT privateordeleted),
misses AS (
    SELECT term, count(DISTINCT columnid) AS n
    FROM public JOIN spellings ON {_NORMALIZED_NAME} = {normalize_text("k")}
    WHERE field_name NOT IN (SELECT k FROM spellings) GROUP BY term
)
SELECT term, count(columnid) AS field_count, count(DISTINCT datasetid) AS dataset_count,
       count(DISTINCT nullif(field_type, '')) AS type_count, coalesce(max(n), 0) AS near_miss_count
FROM terms LEFT JOIN misses USING (term) LEFT JOIN spellings USING (term)
LEFT JOIN public ON field_name = k GROUP BY term
"""

GLOSSARY_CANDIDATES = f"""
WITH named AS (
    SELECT *, {_NORMALIZED_NAME} AS name FROM ({FILLED_MASTER})
    WHERE NOT privateordeleted AND datasetid NOT IN ('', '#N/A')
), fields AS (
    SELECT *, count(*) OVER (PARTITION BY name, field_type) AS alike FROM named
    WHERE name <> '' AND name NOT IN (
        SELECT unnest([{normalize_text("k")}, {normalize_text("v")}]) FROM {select_lookup_entries("global_fields")})
)
SELECT name AS field_name, count(*) AS field_count, count(DISTINCT datasetid) AS dataset_count,
       count(DISTINCT nullif(department, '')) AS department_count,
       count(DISTINCT nullif(field_definition, '')) AS definition_count,
       coalesce(first(field_type ORDER BY alike DESC, field_type) FILTER (field_type <> ''), '')
           AS usual_type
FROM fields GROUP BY name HAVING dataset_count >= 3 AND department_count >= 2
"""


def _build_transitive_closure_ctes(edges_query: str) -> str:
    return f"""
    links(a, b) AS ({edges_query}),
    arcs(a, b) AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reach(node, other) AS (
        SELECT a, a FROM arcs
        UNION SELECT b, other FROM reach JOIN arcs ON a = node WHERE other < b
    ),
    components AS (
        SELECT node, min(other) AS smallest, count(*) OVER (PARTITION BY min(other)) AS members
        FROM reach GROUP BY node
    )"""


_ALIAS_EDGES = f"""
    FROM (SELECT {_NORMALIZED_NAME} AS a, {normalize_text("field_alias")} AS b FROM master_dictionary
          UNION SELECT {normalize_text("k")}, {normalize_text("v")} FROM {select_lookup_entries("global_fields")})
    WHERE a <> b AND a <> '' AND b <> ''"""

SYNONYM_GROUPS = f"""
WITH RECURSIVE {_build_transitive_closure_ctes(_ALIAS_EDGES)}
SELECT node AS field_name, smallest AS group_name, members AS group_size FROM components
"""

_SCHEMAS = f"""
    SELECT datasetid, list_sort(list_distinct(list(nullif({_NORMALIZED_NAME}, '')))) AS names
    FROM master_dictionary WHERE datasetid NOT IN ('', '#N/A') GROUP BY 1"""

_FAMILY_EDGES = """
    SELECT x.datasetid, y.datasetid
    FROM schemas x JOIN schemas y USING (names) WHERE len(names) >= 5
    UNION SELECT datasetid, datasetid FROM schemas
    UNION SELECT x.dataset_id, y.dataset_id FROM entered x JOIN entered y USING (inventory_id)"""

DATASET_FAMILIES = f"""
WITH RECURSIVE schemas AS ({_SCHEMAS}),
entered AS (
    FROM dataset_inventory SEMI JOIN schemas ON dataset_id = datasetid WHERE inventory_id <> ''
),
{_build_transitive_closure_ctes(f"FROM ({_FAMILY_EDGES})")}
SELECT node AS datasetid, smallest AS family_id, members AS family_size FROM components
"""

SIMILAR_SCHEMAS = f"""
WITH members AS (
    SELECT datasetid, len(names) AS n, unnest(names) AS name FROM ({_SCHEMAS}) WHERE n >= 5
)
SELECT a.datasetid AS dataset_a, b.datasetid AS dataset_b, count(*) AS shared_names,
       count(*) / (a.n + b.n - count(*)) AS name_overlap
FROM members a JOIN members b ON a.name = b.name AND a.datasetid < b.datasetid
GROUP BY a.datasetid, b.datasetid, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

SUGGESTED_DEFINITIONS = f"""
WITH donors AS (
    FROM ({FILLED_MASTER})
    WHERE NOT privateordeleted AND status IN {CURATED_STATUSES} AND {normalize_text("field_definition")} <> ''
)
SELECT t.columnid, d.field_definition AS suggested_definition, count(*) AS votes,
       (sum(count(*)) OVER (PARTITION BY t.columnid))::BIGINT AS donor_count
FROM ({ASSIGNABLE_FIELDS}) t JOIN donors d
  ON d.datasetid <> t.datasetid AND d.field_type = t.field_type
 AND {normalize_text("d.field_name")} = nullif({normalize_text("t.field_name")}, '')
WHERE t.status NOT IN {DONE_STATUSES} AND t.field_definition = '' GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY t.columnid ORDER BY count(*) DESC, d.field_definition) = 1
"""

RENAMED_FIELDS = f"""
WITH stale AS (
    SELECT *, {_NORMALIZED_NAME} AS name FROM ({FILLED_MASTER}) ANTI JOIN asset_fields USING (columnid)
    QUALIFY count(*) OVER (PARTITION BY datasetid, name) = 1
), newest AS (
    FROM asset_fields WHERE columnid <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY columnid)
), fresh AS (
    SELECT columnid AS new_columnid, systemid AS datasetid, {_NORMALIZED_NAME} AS name
    FROM newest ANTI JOIN master_dictionary USING (columnid)
    QUALIFY count(*) OVER (PARTITION BY systemid, name) = 1
)
SELECT columnid AS old_columnid, new_columnid, datasetid, field_definition, field_alias, status
FROM stale JOIN fresh USING (datasetid, name)
WHERE datasetid <> '' AND name <> '' AND field_definition <> ''
"""

VIEW_LINEAGE = """
WITH RECURSIVE assets AS (
    SELECT DISTINCT u_id, nullif(parent_uid, '') AS parent,
           nullif(data_steward_email, '') AS steward
    FROM asset_inventory
), walk(origin, reached, steward, path) AS (
    SELECT u_id, u_id, steward, [u_id] FROM assets WHERE parent IS NOT NULL
    UNION ALL
    SELECT origin, parent, coalesce(walk.steward, assets.steward), list_append(path, parent)
    FROM walk JOIN assets ON u_id = reached WHERE NOT list_contains(path, parent)
), ends AS (
    SELECT origin, reached, len(path) - 1 AS hops,
           coalesce(walk.steward, assets.steward) AS steward,
           if(u_id IS NULL, 'dangling', 'rooted') AS outcome
    FROM walk LEFT JOIN assets ON u_id = reached WHERE parent IS NULL
)
SELECT u_id, coalesce(outcome, 'cycle') AS outcome, reached AS root_id, hops::INT AS hops,
       coalesce(ends.steward, assets.steward, '') AS effective_steward
FROM assets LEFT JOIN ends ON origin = u_id WHERE parent IS NOT NULL
"""
