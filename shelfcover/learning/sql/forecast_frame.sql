-- The rows of the forecast, with the plain average and the actual sales.
-- uses: identified_positions
WITH series AS (
    SELECT store_name, sku,
        list_avg(list(sales_qty ORDER BY business_date DESC)[:7]) AS baseline_qty
    FROM identified_positions
    WHERE sales_qty IS NOT NULL AND business_date < DATE '2025-03-02'
    GROUP BY ALL
    HAVING count(*) FILTER (business_date >= DATE '2025-02-02') >= 7
)
SELECT business_date, store_name, sku, baseline_qty, sales_qty AS actual_qty
FROM (SELECT *, DATE '2025-03-02' + unnest(range(7))::INTEGER AS business_date FROM series)
LEFT JOIN identified_positions USING (business_date, store_name, sku)
