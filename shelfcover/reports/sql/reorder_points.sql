-- Reorder points from the last 28 calendar days. The factors are the normal quantiles of 99, 95
-- and 90 percent.
-- uses: latest_stock_position
-- uses: calendar_day_consumption
SELECT store_name, sku, business_date, criticality, indent_cycle, closing_balance, daily_demand,
    CASE criticality
        WHEN 'High' THEN 2.3263478740408408 WHEN 'Medium' THEN 1.6448536269514722
        ELSE 1.2815515655446004
    END * spread * sqrt(indent_cycle) AS safety_stock,
    daily_demand * indent_cycle + safety_stock AS reorder_point,
    closing_balance < round(reorder_point, 8) AS is_due
FROM (
    SELECT store_name, sku, latest.business_date,
        avg(greatest(sales_qty, 0)) AS daily_demand,
        stddev_pop(greatest(sales_qty, 0)) AS spread
    FROM latest_stock_position latest
    JOIN calendar_day_consumption days USING (store_name, sku)
    WHERE is_current AND latest.business_date - days.business_date BETWEEN 0 AND 27
    GROUP BY ALL
)
JOIN silver_unique_masters USING (business_date, store_name, sku)
WHERE indent_cycle > 0
