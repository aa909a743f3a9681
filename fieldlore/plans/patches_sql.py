"""DuckDB SQL equivalents of the results of ``plans.patches``."""

from fieldlore.plans.common_sql import SUBMITTED_STATUSES, parse_timestamp

_TEXT_COLUMNS = (
    "field_definition",
    "field_alias",
    "field_type_flag",
    "status",
    "nbeid",
)
_FLAG_COLUMNS = ("field_documented", "privateordeleted")

PATCHED_MASTER = f"""
WITH p AS (
    SELECT columnid,
           {", ".join(f"arg_max({name}, patch_no) AS {name}" for name in (*_TEXT_COLUMNS, *_FLAG_COLUMNS))},
           arg_max(date_last_changed, patch_no) FILTER (
               date_last_changed = '' OR {parse_timestamp("date_last_changed")} IS NOT NULL
           ) AS changed
    FROM master_patches WHERE columnid <> '' GROUP BY 1
)
SELECT columnid, {", ".join(f"coalesce(p.{name}, m.{name}, '') AS {name}" for name in _TEXT_COLUMNS)},
       {", ".join(f"coalesce(p.{name}, m.{name}) AS {name}" for name in _FLAG_COLUMNS)},
       if(changed IS NULL, date_last_changed, {parse_timestamp("changed")}) AS date_last_changed,
       m.columnid IS NULL AS inserted
FROM master_dictionary m FULL JOIN p USING (columnid)
"""

STATUS_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY columnid ORDER BY patch_no)
              - row_number() OVER (PARTITION BY columnid, status ORDER BY patch_no) AS island
    FROM (SELECT DISTINCT * FROM master_patches WHERE columnid <> '' AND status IS NOT NULL)
), spells AS (
    SELECT columnid, status, min(patch_no) AS first_patch_no, count(*) AS patch_count,
           first(sent_at ORDER BY patch_no) AS valid_from
    FROM islands GROUP BY columnid, status, island
)
SELECT *, (row_number() OVER field)::INT AS spell_no, lead(valid_from) OVER field AS valid_to,
       lead(status) OVER field IS NULL AS is_current
FROM spells WINDOW field AS (PARTITION BY columnid ORDER BY first_patch_no)
"""

REVIEW_TURNAROUND = f"""
WITH timed AS (SELECT DISTINCT * FROM master_patches WHERE sent_at IS NOT NULL),
requests AS (
    FROM timed WHERE status = 'For Review by Steward'
    QUALIFY patch_no = min(patch_no) OVER (PARTITION BY columnid)
), waits AS (
    SELECT r.columnid, (epoch_us(a.sent_at) - epoch_us(r.sent_at)) / 3600e6 AS hours
    FROM requests r ASOF LEFT JOIN (FROM timed WHERE status IN {SUBMITTED_STATUSES}) a
      ON a.columnid = r.columnid AND r.patch_no < a.patch_no
)
SELECT coalesce(department, '') AS department, count(*) AS requested_fields,
       count(hours) AS answered_fields, avg(hours) AS mean_hours, median(hours) AS median_hours,
       max(hours) AS max_hours
FROM waits JOIN master_dictionary USING (columnid) GROUP BY 1
"""
