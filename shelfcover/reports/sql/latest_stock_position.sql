-- The newest row of each store and SKU.
-- uses: replenishment_metrics
SELECT store_name, sku, * EXCLUDE (store_name, sku),
    (DATE '2025-03-10' - business_date)::INTEGER AS days_since_seen,
    days_since_seen <= 7 AS is_current
FROM replenishment_metrics
WHERE business_date <= DATE '2025-03-10'
QUALIFY business_date = max(business_date) OVER (PARTITION BY store_name, sku)
