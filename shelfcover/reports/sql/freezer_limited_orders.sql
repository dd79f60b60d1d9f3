-- Orders of frozen items against the space left after the stock and the more urgent orders.
-- uses: order_sheet
WITH frozen AS (
    SELECT store_name, sku, cover_days, frozen_capacity_in_ltr_for_one_unit AS litres,
        available_space_in_ltr
            - sum(greatest(latest.closing_balance, 0) * litres) OVER (PARTITION BY store_name)
            AS room
    FROM latest_stock_position latest
    JOIN silver_unique_masters USING (business_date, store_name, sku)
    WHERE is_current AND litres > 0
)
SELECT store_name, sku, cover_days, order_qty,
    round(room - coalesce(sum(order_qty * litres) OVER more_urgent, 0), 8) AS free_space,
    if(free_space < order_qty * litres, greatest(floor(free_space / litres), 0), order_qty)
        AS fitted_qty
FROM frozen JOIN order_sheet USING (store_name, sku)
WINDOW more_urgent AS (
    PARTITION BY store_name ORDER BY cover_days, sku
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
