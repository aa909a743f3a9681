"""DuckDB SQL equivalents of the results of ``plans.stewards``."""

from fieldlore.plans.common_sql import (
    ASSIGNABLE_FIELDS,
    CURATED_STATUSES,
    DONE_STATUSES,
    RUN_TIME,
)

OPEN_DATASETS = f"""
SELECT data_steward, inventoryid, datasetid, dataset_name, open_data_portal_url,
       count(*) AS open_fields
FROM ({ASSIGNABLE_FIELDS}) WHERE status NOT IN {DONE_STATUSES} GROUP BY ALL
"""

STEWARD_PROGRESS = f"""
SELECT data_steward, done > 0 AS submitted, done AS submitted_fields_cnt,
       total - done AS fields_to_do_cnt, total AS total_fields,
       (10000 * done // total + (2 * (10000 * done % total) >= total)::INT) / 100 AS percent_done
FROM (SELECT data_steward, count(*) FILTER (status IN {DONE_STATUSES}) AS done, count(*) AS total
      FROM ({ASSIGNABLE_FIELDS}) GROUP BY 1)
WHERE done < total
"""

STEWARD_ROSTER = f"""
SELECT data_steward, data_steward_name, department, count(*) AS field_count,
       row_number() OVER (PARTITION BY data_steward ORDER BY data_steward_name, department) = 1
           AS is_contact
FROM ({ASSIGNABLE_FIELDS}) GROUP BY 1, 2, 3
"""

STEWARD_REASSIGNMENTS = f"""
SELECT data_steward AS old_steward, coalesce(data_steward_email, '') AS new_steward,
       count(DISTINCT datasetid) AS dataset_count, count(*) AS field_count,
       count(*) FILTER (status NOT IN {DONE_STATUSES}) AS open_fields
FROM ({ASSIGNABLE_FIELDS})
LEFT JOIN (SELECT DISTINCT u_id, data_steward_email FROM asset_inventory
           WHERE asset_type IN ('dataset', 'esri map', 'gis map')) ON u_id = datasetid
WHERE old_steward <> new_steward GROUP BY 1, 2
"""

REVIEW_PATCH = f"""
SELECT columnid, a.status AS previous_status, 'For Review by Steward' AS status,
       {RUN_TIME} AS date_last_changed
FROM ({ASSIGNABLE_FIELDS}) a
WHERE a.status NOT IN {CURATED_STATUSES} AND a.status <> 'Do Not Process'
  AND datasetid IN (SELECT datasetid FROM ({OPEN_DATASETS}))
"""

WORKBOOK_ROWS = f"""
SELECT sent.data_steward, datasetid, columnid, dataset_name, open_data_portal_url,
       field_name, field_type, field_definition, field_alias, field_type_flag
FROM (SELECT DISTINCT data_steward, datasetid FROM ({OPEN_DATASETS})) sent
JOIN ({ASSIGNABLE_FIELDS}) USING (datasetid)
WHERE status <> 'Submitted by Steward'
"""

STEWARD_PACKETS = f"""
WITH contacts AS (
    SELECT *, string_split(data_steward_name, ' ') AS names,
           [upper(p[1]) || lower(p[2:])
            FOR p IN string_split(split_part(data_steward, '@', 1), '.')] AS box
    FROM ({STEWARD_ROSTER}) WHERE is_contact
)
SELECT data_steward, data_steward_name, department,
       coalesce(if(data_steward_name = '', box[1], array_to_string(names[:-2], '_')), '')
           AS first_name,
       coalesce(if(data_steward_name = '', box[2], names[-1]), '') AS last_name,
       'data_dictionary_' || first_name || '_' || last_name || '_2025_03_01_.xlsx' AS file_name,
       dataset_count, fields_to_do_cnt, percent_done
FROM ({STEWARD_PROGRESS}) JOIN contacts USING (data_steward)
JOIN (SELECT data_steward, count(DISTINCT datasetid) AS dataset_count
      FROM ({OPEN_DATASETS}) GROUP BY 1)
USING (data_steward)
"""


def _escape_html(expr: str) -> str:
    ascii_only = f"regexp_replace({expr}, '[^[:ascii:]]', '', 'g')"
    return f"replace(replace(replace({ascii_only}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


STEWARD_NOTICES = f"""
WITH tables AS (
    SELECT data_steward, string_agg(
        concat('<tr><td>', {_escape_html("datasetid")}, '</td><td>', {_escape_html("dataset_name")},
               '</td><td class="count">', open_fields, '</td></tr>'),
        ' ' ORDER BY datasetid, dataset_name, inventoryid, open_data_portal_url) AS dataset_rows
    FROM ({OPEN_DATASETS}) WHERE data_steward <> '' GROUP BY 1
)
SELECT data_steward AS recipient, split_part(data_steward_name, ' ', 1) AS greeting_name, file_name,
       submitted AS started, dataset_rows,
       concat('Please review the data dictionary: ', fields_to_do_cnt, ' open fields') AS subject,
       concat('<p>Hello ', {_escape_html("greeting_name")}, ',</p><p>',
              if(submitted,
                 concat('Thank you: ', submitted_fields_cnt, ' of your ', total_fields, ' fields (',
                        printf('%.2f', percent_done), '%) are done. ',
                        fields_to_do_cnt, ' are still open.'),
                 fields_to_do_cnt || ' fields of your datasets are waiting for a definition.'),
              '</p><table><tr><th>Dataset id</th><th>Dataset</th><th>Open fields</th></tr>',
              dataset_rows, '</table><p>Please fill in the workbook ', {_escape_html("file_name")},
              ' and send it back through the upload form.</p>') AS body
FROM ({STEWARD_PACKETS}) JOIN ({STEWARD_PROGRESS}) USING (data_steward, fields_to_do_cnt, percent_done)
JOIN tables USING (data_steward)
"""

# file_count is 1 as long as no workbook is large enough to be split across multiple files.
ATTACHED_WORKBOOKS = f"""
SELECT recipient, file_name, 1 AS file_count, count(*) AS field_rows,
       min(columnid) AS first_columnid, max(columnid) AS last_columnid
FROM ({STEWARD_NOTICES}) JOIN ({WORKBOOK_ROWS}) ON recipient = data_steward GROUP BY ALL
"""
