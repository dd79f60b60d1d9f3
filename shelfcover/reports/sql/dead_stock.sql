-- Stock on hand that hasn't sold for four weeks.
-- uses: identified_positions
SELECT store_name, sku, business_date, item_name, closing_balance, closing_cost,
    max(business_date) FILTER (sales_qty > 0) OVER series AS last_sale_date,
    (business_date - coalesce(last_sale_date, min(business_date) OVER series))::INTEGER AS idle_days
FROM identified_positions
WHERE business_date <= DATE '2025-03-10'
WINDOW series AS (PARTITION BY store_name, sku)
QUALIFY business_date = max(business_date) OVER series
    AND business_date >= DATE '2025-02-10' AND closing_balance > 0 AND idle_days >= 28
