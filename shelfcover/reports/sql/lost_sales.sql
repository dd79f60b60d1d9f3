-- What stockout days sold less than the stocked days before them.
-- uses: identified_positions
SELECT date_trunc('month', business_date)::DATE AS month_start, store_name, sku,
    count(*) AS stockout_days,
    coalesce(sum(sales_qty), 0) AS sold_qty,
    coalesce(sum(usual - sales_qty) FILTER (usual > sales_qty), 0) AS lost_qty
FROM (
    SELECT *,
        avg(sales_qty) FILTER (closing_balance > 0) OVER (
            PARTITION BY store_name, sku ORDER BY business_date
            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS usual
    FROM identified_positions
)
WHERE closing_balance <= 0
GROUP BY ALL
