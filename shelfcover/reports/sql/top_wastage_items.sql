-- The five SKUs with the most shrinkage cost per store and month.
-- uses: identified_positions
SELECT month_start, store_name,
    (row_number() OVER (store_month ORDER BY wastage_cost DESC, sku))::INTEGER AS wastage_rank,
    sku, wastage_cost, wastage_qty,
    wastage_cost / sum(wastage_cost) OVER store_month AS store_share
FROM (
    SELECT date_trunc('month', business_date)::DATE AS month_start, store_name, sku,
        round(sum(shrinkage_cost::DECIMAL(38, 8)), 2)::DOUBLE AS wastage_cost,
        round(coalesce(sum(shrinkage_qty::DECIMAL(38, 8)), 0), 2)::DOUBLE AS wastage_qty
    FROM identified_positions
    GROUP BY ALL
    HAVING wastage_cost > 0
)
WINDOW store_month AS (PARTITION BY month_start, store_name)
QUALIFY wastage_rank <= 5
