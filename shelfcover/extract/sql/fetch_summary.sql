-- Attempts, failures and records per run and date, and per run.
-- uses: paged_fetch
SELECT run_id, business_date,
    count(*) AS attempts,
    count(*) FILTER (NOT ok) AS failures,
    sum(record_count)::BIGINT AS record_count,
    100 * failures / attempts AS failure_percent,
    10 * failures > attempts AS over_limit
FROM paged_fetch
GROUP BY run_id, ROLLUP (business_date)
