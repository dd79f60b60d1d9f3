-- The outcome of each request.
-- uses: page_requests
-- uses: pages_read
-- uses: fetched_records
SELECT run_id, store_code, business_date,
    bool_or(call_id IS NOT NULL AND next_key IS NULL) AS ok,
    count(call_id)::INTEGER AS page_count,
    coalesce(sum(records), 0)::BIGINT AS record_count
FROM page_requests
LEFT JOIN pages_read USING (run_id, store_code, business_date)
LEFT JOIN (SELECT call_id, count(*) AS records FROM fetched_records GROUP BY ALL) USING (call_id)
GROUP BY ALL
