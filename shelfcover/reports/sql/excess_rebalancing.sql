-- The overlaps between the running totals of offers and of needs.
-- uses: selling_positions
WITH givers AS (
    SELECT sku, store_region, store_name AS from_store,
        greatest(0, floor(closing_balance - adc_7_days * target_days))::BIGINT AS offer,
        sum(offer) OVER (PARTITION BY sku, store_region ORDER BY offer DESC, store_name) AS offered
    FROM selling_positions JOIN default_policy USING (store_region)
    WHERE stock_health = 'Excess'
), takers AS (
    SELECT sku, store_region, store_name AS to_store,
        ceil(suggested_indent)::BIGINT AS need,
        sum(need) OVER (PARTITION BY sku, store_region ORDER BY cover_days, store_name) AS needed
    FROM selling_positions
    WHERE stock_health = 'Critical'
)
SELECT sku, store_region, from_store, to_store,
    (least(offered, needed) - greatest(offered - offer, needed - need))::BIGINT AS transfer_qty
FROM givers JOIN takers USING (sku, store_region)
WHERE transfer_qty > 0
