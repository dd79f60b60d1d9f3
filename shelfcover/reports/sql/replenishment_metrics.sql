-- Cover, suggested order and band. Rounding is as in the mart.
-- uses: silver_unique_masters
-- uses: default_policy
SELECT business_date, store_name, sku, item_name, category, store_region,
    closing_balance, adc_7_days,
    closing_balance / nullif(adc_7_days, 0) AS cover_days,
    CASE WHEN cover_days > skip_days THEN 0
        ELSE abs(adc_7_days * target_days - closing_balance)::VARCHAR::DECIMAL(38, 2)::DOUBLE
    END AS suggested_indent,
    CASE WHEN cover_days <= critical_days THEN 'Critical'
        WHEN cover_days >= excess_days THEN 'Excess'
        WHEN cover_days < excess_days THEN 'Normal'
    END AS stock_health
FROM silver_unique_masters LEFT JOIN default_policy USING (store_region)
WHERE business_date IS NOT NULL AND sku IS NOT NULL
    AND store_name NOT IN ('Loading...', '#REF!', 'Retired Store', 'Retired Store' || chr(10))
