-- The true numbers behind the estimates of stores, SKUs and pairs that sold in 28 days.
-- uses: identified_positions
SELECT business_date + age::INTEGER AS business_date,
    count(*) AS selling_rows,
    count(DISTINCT store_name) AS active_stores,
    count(DISTINCT sku) AS active_skus,
    count(DISTINCT (store_name, sku)) AS active_pairs
FROM (
    SELECT business_date, store_name, sku, unnest(range(28)) AS age
    FROM identified_positions
    WHERE sales_qty > 0
)
GROUP BY ALL
HAVING min(age) = 0
