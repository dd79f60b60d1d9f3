-- The current positions of items that sell, with their master attributes.
-- uses: latest_stock_position
SELECT latest.*, case_size, criticality, last_indent_date, indent_cycle
FROM latest_stock_position latest
JOIN silver_unique_masters USING (business_date, store_name, sku)
WHERE is_current AND latest.adc_7_days > 0
