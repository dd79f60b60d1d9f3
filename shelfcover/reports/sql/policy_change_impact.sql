-- Positions by their current and their proposed band.
-- uses: replenishment_metrics
SELECT store_region,
    stock_health AS current_health,
    CASE WHEN cover_days <= critical_days THEN 'Critical'
        WHEN cover_days >= excess_days THEN 'Excess'
        WHEN cover_days < excess_days THEN 'Normal'
    END AS proposed_health,
    count(*) AS position_count,
    sum(suggested_indent) AS current_indent,
    sum(CASE WHEN cover_days > skip_days THEN 0
        ELSE abs(adc_7_days * target_days - closing_balance)::VARCHAR::DECIMAL(38, 2)::DOUBLE
    END) AS proposed_indent
FROM replenishment_metrics
LEFT JOIN (
    VALUES ('Central Warehouse', 7, 21, 21, 14),
        ('Metro Region', 7, 21, 21, 14),
        ('Coastal Region', 7, 21, 21, 14),
        ('Remote Region', 14, 45, 45, 40)
) proposed (store_region, critical_days, excess_days, target_days, skip_days) USING (store_region)
GROUP BY ALL
