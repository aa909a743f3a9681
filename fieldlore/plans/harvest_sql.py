"""DuckDB SQL equivalents of the jobs in ``plans.harvest``."""

from fieldlore.plans.common_sql import (
    coalesce_to_blank,
    parse_json_object,
    extract_json_string,
)


def _epoch_to_timestamp(seconds: str) -> str:
    return f"""CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799
                    THEN timezone('UTC', make_timestamp({seconds} * 1000000)) END"""


def _fields(source: str) -> str:
    return f"""
    SELECT systemid || '_' || api AS columnid, id AS internalcolumnid, systemid, data_type,
           coalesce(title, '') AS dataset_name,
           {_epoch_to_timestamp("t1")} AS createdat, {_epoch_to_timestamp("t2")} AS rowsupdatedat,
           {_epoch_to_timestamp("t3")} AS viewlastmodified, {_epoch_to_timestamp("t4")} AS indexupdatedat,
           {coalesce_to_blank("childview", "department", "field_name", "field_type")},
           CASE WHEN render IN ('text', 'url', 'html', 'drop_down_list', 'phone') THEN 'text'
                WHEN render IN ('number', 'money', 'percent') THEN 'numeric'
                WHEN render IN ('calendar_date', 'date') THEN 'timestamp'
                WHEN render = 'checkbox' THEN 'boolean'
                WHEN render IN ('document', 'photo') THEN 'blob'
                WHEN render = 'location' THEN 'geometry: point'
                WHEN render SIMILAR TO '(multi)?(point|line|polygon)' THEN 'geometry: ' || render
                ELSE '' END AS field_render_type,
           {coalesce_to_blank("field_description")}, api AS field_api_name, row_no
    FROM ({source}) WHERE api <> ''"""


def _build_backfill_query(fields_table: str) -> str:
    return _fields(f"""
        SELECT u_id AS systemid, 'tabular' AS data_type, asset_name AS title, '' AS childview,
               publishing_department AS department,
               floor(creation_date / 1000)::BIGINT AS t1,
               floor(last_update_date_data / 1000)::BIGINT AS t2,
               NULL::BIGINT AS t3, NULL::BIGINT AS t4,
               id, field_name, api, field_type, render, field_description, row_no
        FROM (SELECT DISTINCT * FROM asset_inventory) JOIN document_columns ON requested_id = u_id
        WHERE asset_type = 'dataset' AND publication_stage = 'published' AND is_public = 'true'
          AND derived_view = 'false' AND publishing_department <> 'other'
          AND NOT EXISTS (SELECT 1 FROM {fields_table} known WHERE known.systemid = u_id)
        QUALIFY row_no = max(row_no) OVER (PARTITION BY u_id, api)""")


_LATEST_VIEWS = f"""
    SELECT *, child_views[1] AS childview,
           {extract_json_string("custom", '$."Department Metrics"."Publishing Department"')} AS department
    FROM (SELECT *, {parse_json_object("metadata.custom_fields")} AS custom FROM catalog_views)
    QUALIFY hit_no = max(hit_no) OVER (PARTITION BY view_id)"""

_TABULAR_QUERY = _fields("""
        SELECT view_id AS systemid, view_type AS data_type, view_name AS title, childview,
               department, created_at AS t1, rows_updated_at AS t2, view_last_modified AS t3,
               index_updated_at AS t4, c.id, c.display_name AS field_name, c.api_name AS api,
               c.data_type_name AS field_type, c.render_type_name AS render,
               c.description AS field_description, row_no
        FROM (SELECT *, unnest(view_columns) AS c, generate_subscripts(view_columns, 1) AS row_no
              FROM latest_views WHERE view_type = 'tabular' AND flags IS NOT NULL)""")

_GEO_QUERY = _fields("""
        SELECT view_id AS systemid, view_type AS data_type, childview, department,
               document_columns.*
        FROM latest_views JOIN document_columns ON requested_id = childview
        WHERE view_type = 'geo' AND flags IS NOT NULL""")

HARVEST_CTES = f"""
latest_views AS ({_LATEST_VIEWS}),
view_documents AS (
    SELECT requested_id, {parse_json_object("body")} AS doc FROM api_documents
    WHERE endpoint = 'views' AND http_status = 200
    QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY requested_id)
),
document_columns AS (
    SELECT requested_id, doc ->> 'name' AS title,
           (doc ->> 'createdAt')::BIGINT AS t1, (doc ->> 'rowsUpdatedAt')::BIGINT AS t2,
           (doc ->> 'viewLastModified')::BIGINT AS t3, (doc ->> 'indexUpdatedAt')::BIGINT AS t4,
           (c ->> 'id')::BIGINT AS id, c ->> 'name' AS field_name, c ->> 'fieldName' AS api,
           c ->> 'dataTypeName' AS field_type, c ->> 'renderTypeName' AS render,
           c ->> 'description' AS field_description, row_no
    FROM (SELECT *, unnest(doc -> '$.columns[*]') AS c,
                 generate_subscripts(json_extract(doc, '$.columns[*]'), 1) AS row_no
          FROM view_documents)
),
tabular AS ({_TABULAR_QUERY}),
geo AS ({_GEO_QUERY}),
searched AS (FROM tabular UNION ALL FROM geo),
harvested AS (FROM searched UNION ALL {_build_backfill_query("searched")})
"""

HARVESTED_FIELDS = f"WITH {HARVEST_CTES} SELECT * EXCLUDE (row_no) FROM harvested"
TABULAR_FIELDS = f"WITH {HARVEST_CTES} SELECT * EXCLUDE (row_no) FROM tabular"
GEO_FIELDS = f"WITH {HARVEST_CTES} SELECT * EXCLUDE (row_no) FROM geo"
BACKFILLED_FIELDS = f"""
WITH {HARVEST_CTES} SELECT * EXCLUDE (row_no) FROM ({_build_backfill_query("asset_fields")})
"""

MISSING_DATASETS = f"""
SELECT DISTINCT u_id AS systemid, coalesce(asset_name, '') AS dataset_name,
       publishing_department AS department,
       {_epoch_to_timestamp("floor(creation_date / 1000)::BIGINT")} AS createdat,
       {_epoch_to_timestamp("floor(last_update_date_data / 1000)::BIGINT")} AS rowsupdatedat
FROM asset_inventory ANTI JOIN asset_fields ON u_id = asset_fields.systemid
WHERE asset_type = 'dataset' AND publication_stage = 'published' AND is_public = 'true'
  AND derived_view = 'false' AND publishing_department <> 'other'
"""

ATTACHED_FILES = rf"""
SELECT view_id AS dataset_id, place::INT AS attachment_no,
       coalesce(nullif(a.asset_id, ''), a.blob_id, '') AS attachment_id,
       replace(coalesce(a.filename, ''), '\', '|') AS attachment_name,
       concat('https://data.example.org/api/views/', view_id, '/files/', attachment_id,
              '?download=true&filename=', a.display_name) AS attachment_url,
       coalesce(view_name, '') AS dataset_name,
       'https://data.example.org/d/' || view_id AS dataset_url,
       contains(translate(attachment_name, 'DATIC', 'datic'), 'datadict')
           AS data_dictionary_attached
FROM (SELECT view_id, view_name, unnest(metadata.attachments) AS a,
             generate_subscripts(metadata.attachments, 1) AS place
      FROM ({_LATEST_VIEWS}))
WHERE a IS NOT NULL
"""


def _select_latest_fields(fields_table: str) -> str:
    return f"""
    SELECT columnid, {coalesce_to_blank("systemid", "field_name", "field_type", "field_description")}
    FROM {fields_table} WHERE columnid <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY columnid)"""


DRIFTED_FIELDS = f"""
WITH {HARVEST_CTES}, o AS ({_select_latest_fields("asset_fields")}), n AS ({_select_latest_fields("harvested")})
SELECT columnid, coalesce(n.systemid, o.systemid) AS systemid,
       CASE WHEN o.systemid IS NULL THEN 'added' WHEN n.systemid IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.field_name AS old_name, n.field_name AS new_name,
       o.field_type AS old_type, n.field_type AS new_type,
       coalesce(o.field_description <> n.field_description, false) AS description_changed
FROM o FULL JOIN n USING (columnid)
WHERE change_kind <> 'changed' OR old_name <> new_name OR old_type <> new_type
    OR description_changed
"""

METADATA_ATTRIBUTES = f"""
WITH RECURSIVE latest_views AS ({_LATEST_VIEWS}),
nodes(view_id, path, node) AS (
    SELECT view_id, 'metadata.custom_fields', custom FROM latest_views
    UNION ALL
    SELECT view_id, path || '.' || unnest(json_keys(node)), unnest(node -> '$.*')
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT view_id, path AS attribute_path,
       CASE WHEN json_type(node) <> 'ARRAY' THEN node ->> '$' END AS attribute_value,
       CASE WHEN json_type(node) = 'ARRAY' THEN json_array_length(node)::INT END AS element_count
FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
UNION ALL
SELECT view_id, 'metadata.attachments', NULL, len(metadata.attachments)::INT
FROM latest_views WHERE metadata.attachments IS NOT NULL
"""
