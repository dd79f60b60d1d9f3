-- Dimension keys with several rows.
-- uses: fact_item_balance
-- uses: dim_store
-- uses: dim_product
WITH members AS (
    SELECT 'dim_store' AS table_name, store_key::BIGINT AS id, store_name AS shown FROM dim_store
    UNION ALL SELECT 'dim_product', product_key::BIGINT, item_name FROM dim_product
), facts AS (
    SELECT 'dim_store' AS table_name, store_key AS id, count(*) AS fact_rows
    FROM fact_item_balance GROUP BY ALL
    UNION ALL SELECT 'dim_product', product_key, count(*) FROM fact_item_balance GROUP BY ALL
), meanings AS (
    SELECT match_name, ('0x' || left(md5(match_name), 15))::BIGINT AS id
    FROM (
        SELECT DISTINCT upper(trim(unnest([store_name, item_name]), ' ')) AS match_name
        FROM raw_positions
    )
)
SELECT table_name, match_name, count(*) AS row_count, count(DISTINCT shown) AS name_count, fact_rows
FROM members JOIN facts USING (table_name, id) JOIN meanings USING (id)
GROUP BY ALL
HAVING row_count > 1
