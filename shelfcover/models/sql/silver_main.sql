-- The distinct rows of real stores, with clean item names and surrogate keys.
-- uses: silver_resolved
SELECT DISTINCT
    * EXCLUDE (city, last_indent_date, indent_cycle, source_file, load_dt, ingested_at) REPLACE (
        regexp_replace(
            trim(regexp_replace(item_name, '["'']+', ' ', 'g'), ' '), '[[:space:]]+', ' ', 'g'
        ) AS item_name
    ),
    city, last_indent_date, indent_cycle,
    strftime(business_date, '%Y%m%d')::INTEGER AS date_key,
    ('0x' || left(md5(upper(trim(store_name, ' '))), 15))::BIGINT AS store_key,
    ('0x' || left(md5(upper(trim(r.item_name, ' '))), 15))::BIGINT AS product_key
FROM silver_resolved r
WHERE store_name NOT IN ('Loading...', '#REF!', 'Retired Store', 'Retired Store' || chr(10))
