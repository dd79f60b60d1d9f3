-- The running average purchase cost, worked out row by row.
-- uses: identified_positions
WITH RECURSIVE days AS MATERIALIZED (
    SELECT business_date, store_name, sku, sales_qty, closing_balance,
        row_number() OVER (PARTITION BY store_name, sku ORDER BY business_date) AS step,
        greatest(opening_balance, 0) AS held,
        CASE WHEN opening_balance > 0 AND opening_cost > 0 THEN opening_cost / opening_balance END
            AS opening_unit_cost,
        CASE WHEN purchase_qty > 0 AND purchase_cost > 0 THEN purchase_qty END AS bought,
        purchase_cost AS paid
    FROM identified_positions
), costs AS (
    SELECT store_name, sku, 0::BIGINT AS step, NULL::DOUBLE AS unit_cost FROM days WHERE step = 1
    UNION ALL
    SELECT store_name, sku, step,
        CASE WHEN bought IS NULL THEN known
            WHEN known IS NULL THEN paid / bought
            ELSE (held * known + paid) / (held + bought)
        END
    FROM (
        SELECT days.*, coalesce(unit_cost, opening_unit_cost) AS known
        FROM (SELECT * REPLACE (step + 1 AS step) FROM costs)
        JOIN days USING (store_name, sku, step)
    )
)
SELECT business_date, store_name, sku, unit_cost,
    coalesce(sales_qty, 0) * unit_cost AS goods_sold_value,
    coalesce(closing_balance, 0) * unit_cost AS closing_value
FROM days JOIN costs USING (store_name, sku, step)
