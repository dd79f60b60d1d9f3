-- The key combinations found in several silver rows.
-- uses: silver_main
SELECT date_key, store_key, product_key, sku,
    min(store_name) AS store_name,
    min(item_name) AS item_name,
    count(*) AS copies,
    count(DISTINCT store_name) AS store_spellings
FROM silver_main
GROUP BY ALL
HAVING copies > 1
