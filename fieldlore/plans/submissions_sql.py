"""DuckDB SQL equivalents of the ``plans.submissions`` results that need no workbook parsing."""

from fieldlore.plans.common_sql import (
    parse_json_object,
    extract_json_string,
    parse_timestamp,
)

FILE_LISTING_CTES = f"""
answers AS (
    SELECT *, unnest(json_keys(doc)) AS question_id, unnest(doc -> '$.*') AS answer
    FROM (SELECT *, {parse_json_object("responses")} AS doc FROM (SELECT DISTINCT * FROM form_responses))
),
elements AS (
    SELECT *, unnest(answer -> '$[*]') AS element,
           generate_subscripts(json_extract(answer, '$[*]'), 1)::INT AS file_no
    FROM answers WHERE json_type(answer) = 'ARRAY'
),
listed AS (
    SELECT *, {extract_json_string("element", "$.id")} AS file_id,
           file_id || '_' || {extract_json_string("element", "$.filename")} AS file_name,
           'https://forms.example.org/attachments/' || file_id || '/download' AS url
    FROM elements WHERE file_id <> '' AND file_name IS NOT NULL
)
"""

UPLOADED_FILES = f"""
WITH {FILE_LISTING_CTES}
SELECT response_id, question_id, file_no, file_id, file_name,
       {parse_timestamp("submitted_at")} AS submitted_at, file_bytes IS NOT NULL AS downloaded
FROM listed LEFT JOIN downloaded_files ON download_url = url
"""
