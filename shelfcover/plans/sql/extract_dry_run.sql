-- What each run that passes the gate would land on each of its dates.
-- uses: run_date_windows
-- uses: load_gate
-- uses: fetched_positions
SELECT run_id, business_date,
    count(store_code) AS row_count,
    count(DISTINCT store_code) AS store_count,
    coalesce(sum(sales_qty), 0) AS sales_qty,
    coalesce(sum(closing_balance), 0) AS closing_balance,
    37 AS column_count
FROM run_date_windows
JOIN load_gate USING (run_id)
LEFT JOIN fetched_positions USING (run_id, business_date)
WHERE verdict = 'pass'
GROUP BY ALL
