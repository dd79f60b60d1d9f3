-- The fact by quarter, outlet type and product name.
-- uses: fact_item_balance
-- uses: dim_date
-- uses: dim_store
-- uses: dim_product
SELECT year_num, quarter_name, outlet_type, item_name,
    count(*) AS fact_rows,
    count(DISTINCT store_key) AS store_count,
    round(coalesce(sum(
        COLUMNS('^(sales_qty|sales_cost|purchase_cost|shrinkage_cost)$')::DECIMAL(38, 8)
    ), 0), 2)::DOUBLE AS "\0"
FROM fact_item_balance
JOIN (SELECT date_key::INTEGER AS date_key, year_num, quarter_name FROM dim_date) USING (date_key)
JOIN (
    SELECT store_key::BIGINT AS store_key, min(outlet_type) AS outlet_type
    FROM dim_store GROUP BY ALL
) USING (store_key)
JOIN (
    SELECT product_key::BIGINT AS product_key, min(item_name) AS item_name
    FROM dim_product GROUP BY ALL
) USING (product_key)
GROUP BY ALL
