-- The positions with a gap in their movements or to the row before.
-- uses: identified_positions
WITH exact AS (
    SELECT business_date, store_name, sku,
        COLUMNS('.*_balance$')::DECIMAL(30, 8) AS "\0",
        coalesce(COLUMNS('.*_qty$'), 0)::DECIMAL(30, 8) AS "\0"
    FROM identified_positions
)
SELECT business_date, store_name, sku,
    round(closing_balance - (
        opening_balance + purchase_qty + transfer_in_qty + housemade_qty + returns_qty + voided_qty
        + audit_variance_qty + adjustment_qty
        - sales_qty - shrinkage_qty - transfer_out_qty - house_consumed_qty
    ), 2)::DOUBLE AS movement_gap,
    lag(business_date) OVER series AS previous_date,
    round(opening_balance - lag(closing_balance) OVER series, 2)::DOUBLE AS carry_gap
FROM exact
WINDOW series AS (PARTITION BY store_name, sku ORDER BY business_date)
QUALIFY movement_gap <> 0 OR carry_gap <> 0
