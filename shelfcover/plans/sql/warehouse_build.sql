-- The size of each stored table.
-- uses: fact_item_balance
-- uses: dim_date
-- uses: dim_store
-- uses: dim_product
-- uses: inventory_summary
SELECT 'bronze' AS table_name, 'bronze' AS layer, count(*) AS row_count, 40 AS column_count
FROM bronze_full_build
UNION ALL SELECT 'silver_resolved', 'silver', count(*), 55 FROM silver_resolved
UNION ALL SELECT 'silver_main', 'silver', count(*), 55 FROM silver_main
UNION ALL SELECT 'fact_item_balance', 'gold', count(*), 46 FROM fact_item_balance
UNION ALL SELECT 'dim_date', 'gold', count(*), 16 FROM dim_date
UNION ALL SELECT 'dim_store', 'gold', count(*), 8 FROM dim_store
UNION ALL SELECT 'dim_product', 'gold', count(*), 4 FROM dim_product
UNION ALL SELECT 'inventory_summary', 'gold', count(*), 32 FROM inventory_summary
