-- The mart. A double goes through text to be rounded by its shortest decimal form.
-- uses: silver_main
-- uses: default_policy
SELECT business_date, store_name, store_region, outlet_type, field_coach, area_coach,
    product_key, item_name, opening_balance, closing_balance,
    ceil(adc_7_days * 100) / 100 AS adc_7_days_reported,
    adc_28_days, criticality, frozen_ambient, case_size, frozen_capacity_in_ltr_for_one_unit,
    available_space_in_ltr, last_indent_date, indent_cycle, item_type, category, state_name, city,
    sales_qty, sales_cost,
    last_indent_date + indent_cycle AS next_indent_date,
    closing_balance * frozen_capacity_in_ltr_for_one_unit AS consumed_space,
    available_space_in_ltr AS total_freezer_space,
    consumed_space - available_space_in_ltr AS remaining_freezer_space,
    abs(
        closing_balance::VARCHAR::DECIMAL(38, 2)::DOUBLE / nullif(adc_7_days_reported, 0)
    )::VARCHAR::DECIMAL(38, 2)::DOUBLE AS stock_left_days,
    CASE WHEN cover > skip_days THEN 0
        ELSE abs(adc_7_days * target_days - closing_balance)::VARCHAR::DECIMAL(38, 2)::DOUBLE
    END AS suggested_indent,
    CASE WHEN cover <= critical_days THEN 'Critical'
        WHEN cover >= excess_days THEN 'Excess'
        WHEN cover < excess_days THEN 'Normal'
    END AS stock_health
FROM (SELECT *, closing_balance / nullif(adc_7_days, 0) AS cover FROM silver_main)
LEFT JOIN default_policy USING (store_region)
WHERE business_date >= DATE '2023-03-10'
