-- Each series on every day from its first to its last.
-- uses: identified_positions
WITH calendar AS (
    SELECT store_name, sku,
        unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
            AS business_date
    FROM identified_positions
    GROUP BY store_name, sku
)
SELECT business_date, store_name, sku,
    p.sku IS NOT NULL AS observed,
    coalesce(p.sales_qty, 0) AS sales_qty,
    last_value(p.closing_balance IGNORE NULLS) OVER series AS closing_balance,
    avg(coalesce(p.sales_qty, 0)) OVER (series ROWS 6 PRECEDING) AS calendar_adc_7,
    avg(coalesce(p.sales_qty, 0)) OVER (series ROWS 27 PRECEDING) AS calendar_adc_28
FROM calendar LEFT JOIN identified_positions p USING (business_date, store_name, sku)
WINDOW series AS (PARTITION BY store_name, sku ORDER BY business_date)
