-- The ten declared tests.
-- uses: grain_violations
-- uses: fact_item_balance
-- uses: dim_date
-- uses: dim_store
-- uses: dim_product
WITH null_counts AS (
    SELECT 'silver_main' AS table_name, count(*) - count(COLUMNS('.*_key$')) AS "\0"
    FROM silver_main
    UNION ALL BY NAME
    SELECT 'fact_item_balance' AS table_name, count(*) - count(COLUMNS('.*_key$')) AS "\0"
    FROM fact_item_balance
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) - count(date_key) AS date_key FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_store' AS table_name, count(*) - count(store_key) AS store_key FROM dim_store
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) - count(product_key) AS product_key
    FROM dim_product
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT table_name, 'not_null' AS test_name, column_name, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (date_key, store_key, product_key))
    UNION ALL
    SELECT 'silver_main', 'unique_grain', 'date_key,store_key,product_key,sku', count(*)
    FROM grain_violations
)
