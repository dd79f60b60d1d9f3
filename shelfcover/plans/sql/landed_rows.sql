-- The landing folder after all runs: a date belongs to the last run that replaced it.
-- uses: staged_rows
-- uses: run_date_windows
-- uses: load_gate
-- uses: fetched_positions
WITH replaced AS (
    SELECT business_date, last(run_id ORDER BY started_at, run_id) AS run_id
    FROM run_date_windows JOIN load_gate USING (run_id) JOIN extract_runs USING (run_id)
    WHERE verdict = 'pass' AND dry_run IS NOT TRUE
    GROUP BY ALL
)
SELECT * FROM staged_rows ANTI JOIN replaced ON replaced.business_date = file_date
UNION ALL BY NAME
SELECT business_date AS file_date, call_id, element_no,
    COLUMNS(* EXCLUDE (run_id, call_id, element_no))::VARCHAR
FROM (SELECT * FROM fetched_positions SEMI JOIN replaced USING (run_id, business_date))
