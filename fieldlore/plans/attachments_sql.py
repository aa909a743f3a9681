"""DuckDB reference queries for the ``plans.attachments`` results that need no workbook parsing."""

from fieldlore.plans.harvest_sql import ATTACHED_FILES

DOWNLOAD_OUTCOMES = f"""
SELECT attachment_url, file_bytes IS NOT NULL AS downloaded,
       octet_length(file_bytes) AS byte_count, sha256(file_bytes) AS content_sha256
FROM (SELECT DISTINCT attachment_url FROM ({ATTACHED_FILES}))
LEFT JOIN downloaded_files ON download_url = attachment_url
"""
