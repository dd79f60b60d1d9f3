-- Whether each run may replace stored days.
-- uses: run_date_windows
-- uses: paged_fetch
SELECT *,
    CASE WHEN run_id IN (SELECT run_id FROM run_date_windows WHERE status <> 'ok') THEN 'rejected'
        WHEN attempts = 0 THEN 'no_attempts'
        WHEN 10 * failures > attempts THEN 'too_many_failures'
        WHEN record_count = 0 AND failures > 0 THEN 'empty_with_failures'
        ELSE 'pass'
    END AS verdict
FROM (
    SELECT run_id,
        count(ok) AS attempts,
        count(*) FILTER (NOT ok) AS failures,
        coalesce(sum(record_count), 0)::BIGINT AS record_count
    FROM extract_runs LEFT JOIN paged_fetch USING (run_id)
    GROUP BY ALL
)
