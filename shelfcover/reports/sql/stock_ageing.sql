-- The latest stock, assigned to receipts from the newest backwards.
-- uses: identified_positions
WITH stocks AS (
    SELECT store_name, sku, business_date AS position_date, closing_balance AS stock
    FROM identified_positions
    QUALIFY business_date = max(business_date) OVER (PARTITION BY store_name, sku)
), receipts AS (
    SELECT store_name, sku, business_date AS receipt_date,
        coalesce(purchase_qty, 0) + coalesce(transfer_in_qty, 0) + coalesce(housemade_qty, 0) AS qty
    FROM identified_positions
    UNION ALL
    SELECT store_name, sku, NULL, stock FROM stocks
)
SELECT store_name, sku, receipt_date, position_date,
    least(qty, stock + qty - sum(qty) OVER newest_first) AS on_hand_qty,
    (position_date - receipt_date)::INTEGER AS age_days
FROM receipts JOIN stocks USING (store_name, sku)
WHERE qty > 0 AND stock > 0
WINDOW newest_first AS (PARTITION BY store_name, sku ORDER BY receipt_date DESC NULLS LAST)
QUALIFY round(on_hand_qty, 8) > 0
