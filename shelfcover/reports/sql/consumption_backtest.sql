-- The errors of both averages against the next row's sales.
-- uses: silver_unique_masters
SELECT date_trunc('month', business_date)::DATE AS month_start, category,
    count(*) AS pair_count,
    avg(abs(error_7)) AS mae_7,
    avg(abs(error_28)) AS mae_28,
    sqrt(avg(error_7 * error_7)) AS rmse_7,
    sqrt(avg(error_28 * error_28)) AS rmse_28
FROM (
    SELECT *,
        lag(adc_7_days) OVER series - sales_qty AS error_7,
        lag(adc_28_days) OVER series - sales_qty AS error_28
    FROM silver_unique_masters
    WHERE business_date IS NOT NULL AND sku IS NOT NULL
    WINDOW series AS (PARTITION BY store_name, sku ORDER BY business_date)
)
WHERE error_7 IS NOT NULL AND error_28 IS NOT NULL
GROUP BY ALL
