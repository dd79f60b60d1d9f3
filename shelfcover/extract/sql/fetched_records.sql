-- The objects in the data array of each page read.
-- uses: pages_read
SELECT *
FROM (
    SELECT call_id, run_id, store_code, business_date,
        (generate_subscripts(page -> '$.data[*]', 1) - 1)::INTEGER AS element_no,
        unnest(page -> '$.data[*]') AS record
    FROM pages_read
)
WHERE json_type(record) = 'OBJECT'
