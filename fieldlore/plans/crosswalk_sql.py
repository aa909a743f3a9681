"""DuckDB reference queries for ``plans.crosswalk``."""

from fieldlore.plans.common_sql import FILLED_MASTER, normalize_text

_CROSSWALK_CTES = f"""
sheets AS (
    SELECT *, nullif({normalize_text("feature_class")}, '') AS class,
           nullif({normalize_text("source_attribute")}, '') AS source
    FROM agency_fields
),
entries AS (
    SELECT l.class, nullif({normalize_text("l.destination_attribute")}, '') AS destination,
           coalesce(l.attribute_definition, '') AS own,
           d.row_no IS NOT NULL OR own <> '' AS has, d.row_no IS NULL OR own = '' AS lacks
    FROM sheets l
    LEFT JOIN sheets d ON d.sheet = 'field_defs' AND d.class = l.class AND d.source = l.source
    WHERE l.sheet = 'field_list' AND l.destination_attribute IS DISTINCT FROM 'Do Not Publish'
),
layers AS (
    SELECT DISTINCT 'tra.' || nullif({normalize_text("layer_name")}, '') AS class,
           nullif(dataset_id, '') AS datasetid
    FROM dataset_inventory
),
pairs AS (
    FROM entries JOIN layers USING (class) JOIN ({FILLED_MASTER}) USING (datasetid)
    WHERE department = 'Transit Authority' AND {normalize_text("field_name")} = destination
)
"""

AGENCY_SUBMISSION = f"""
WITH {_CROSSWALK_CTES}
SELECT columnid, dataset_name, open_data_portal_url, field_name, field_type,
       own AS field_definition, '' AS field_alias, '' AS field_type_flag
FROM pairs WHERE has
"""

AGENCY_COVERAGE = f"""
WITH {_CROSSWALK_CTES}
SELECT grouping(class) = 1 AS is_total, coalesce(class, '') AS feature_class,
       count(*) FILTER (NOT paired) AS field_count,
       count(*) FILTER (NOT paired AND has) AS with_definition,
       count(*) FILTER (NOT paired AND lacks) AS without_definition,
       count(*) FILTER (paired AND has) AS with_definition_in_master,
       count(*) FILTER (paired AND lacks) AS without_definition_in_master
FROM (SELECT class, has, lacks, false AS paired FROM entries SEMI JOIN layers USING (class)
      UNION ALL SELECT class, has, lacks, true FROM pairs)
GROUP BY ROLLUP (class)
"""

AGENCY_GAPS = f"""
WITH {_CROSSWALK_CTES},
reached AS (
    SELECT class, {normalize_text("field_name")} AS name
    FROM layers JOIN master_dictionary USING (datasetid) WHERE department = 'Transit Authority'
),
published AS (
    SELECT row_no, coalesce(class, '') AS feature_class,
           {normalize_text("destination_attribute")} AS field_name,
           coalesce(attribute_definition, '') AS field_definition
    FROM sheets
    WHERE sheet = 'field_list' AND destination_attribute IS DISTINCT FROM 'Do Not Publish'
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM layers WHERE class = feature_class) THEN 'untracked_layer'
    WHEN NOT EXISTS (FROM layers WHERE class = feature_class AND datasetid IS NOT NULL)
        THEN 'layer_without_dataset'
    WHEN NOT EXISTS (FROM reached WHERE class = feature_class AND name <> '')
        THEN 'dataset_without_fields'
    ELSE 'unknown_field' END AS reason
FROM published
WHERE NOT EXISTS (FROM reached WHERE class = feature_class AND name = field_name AND name <> '')
"""
