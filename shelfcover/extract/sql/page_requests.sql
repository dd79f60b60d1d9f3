-- Every store on every date of every valid run.
-- uses: store_directory
-- uses: run_date_windows
SELECT run_id, unnest((SELECT list(store_code) FROM store_directory)) AS store_code, business_date
FROM run_date_windows
WHERE status = 'ok'
