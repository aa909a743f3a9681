"""DuckDB reference queries for ``plans.audit``."""

LOAD_OUTCOMES = """
SELECT DISTINCT *, if(
    written_count = source_count OR stored_count = source_count
        OR 20 * abs(written_count::HUGEINT - source_count) <= source_count,
    'success', 'failed') AS outcome
FROM load_log
"""

LOAD_AUDIT = f"""
SELECT load_no, run_id, target_id, outcome, written_count / nullif(source_count, 0) AS written_ratio
FROM ({LOAD_OUTCOMES})
"""

STATUS_MESSAGES = f"""
SELECT run_id, job_name,
       if(bool_and(outcome = 'success'), 'SUCCESS: ', 'FAILED: ') || job_name AS subject,
       count(*) AS load_count, count(*) FILTER (outcome = 'failed') AS failed_count,
       string_agg(concat(upper(outcome), ': ', target_name, '-> Total Rows:', source_count,
                         ', Rows Inserted: ', written_count,
                         ', Link: http://data.example.org/', target_id),
                  chr(10) ORDER BY load_no) AS message
FROM ({LOAD_OUTCOMES}) GROUP BY run_id, job_name
"""

FAILURE_STREAKS = f"""
WITH ordered AS (
    SELECT *, count(*) FILTER (outcome = 'success') OVER target AS successes,
           lead(load_no) OVER target AS next_no, lead(finished_at) OVER target AS next_at
    FROM ({LOAD_OUTCOMES}) WINDOW target AS (PARTITION BY target_id ORDER BY load_no)
)
SELECT target_id, min(load_no) AS first_load_no, max(load_no) AS last_load_no,
       count(*) AS failed_loads, first(finished_at ORDER BY load_no) AS started_at,
       last(next_no ORDER BY load_no) IS NOT NULL AS recovered,
       last(next_at ORDER BY load_no) AS recovered_at
FROM ordered WHERE outcome = 'failed' GROUP BY target_id, successes HAVING count(*) > 1
"""
