-- The days more than six median deviations from their series' median.
-- uses: identified_positions
SELECT business_date, store_name, sku, sales_qty, median_sales, median_deviation,
    (sales_qty - median_sales) / median_deviation AS score
FROM identified_positions
JOIN (
    SELECT store_name, sku, median(sales_qty) AS median_sales, mad(sales_qty) AS median_deviation
    FROM identified_positions
    GROUP BY ALL
    HAVING count(sales_qty) >= 14 AND median_deviation > 0
) USING (store_name, sku)
WHERE abs(score) > 6
