-- The runs of Critical rows.
-- uses: replenishment_metrics
WITH numbered AS (
    SELECT *,
        row_number() OVER series
            - row_number() OVER (PARTITION BY store_name, sku, stock_health ORDER BY business_date)
            AS spell,
        lead(business_date) OVER series AS following_date,
        lead(stock_health) OVER series AS following_health
    FROM replenishment_metrics
    WINDOW series AS (PARTITION BY store_name, sku ORDER BY business_date)
)
SELECT store_name, sku,
    min(business_date) AS start_date,
    max(business_date) AS end_date,
    count(*) AS observed_days,
    count(*) FILTER (closing_balance <= 0) AS stockout_days,
    min(cover_days) AS lowest_cover,
    last(following_date ORDER BY business_date) AS next_date,
    last(following_health ORDER BY business_date) AS next_health
FROM numbered
WHERE stock_health = 'Critical'
GROUP BY store_name, sku, spell
