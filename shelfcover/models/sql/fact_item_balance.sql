-- The conformed fact without the columns that the dimensions hold.
-- uses: silver_main
SELECT date_key, store_key, product_key, COLUMNS('^(opening|closing)'), activity,
    COLUMNS('^(yield|sales|returns|voided|purchase|audit|adjustment|shrinkage|transfer|house)'),
    adc_7_days, item_type, category, measuring_unit, sku, adc_28_days,
    criticality, frozen_ambient, case_size, frozen_capacity_in_ltr_for_one_unit,
    available_space_in_ltr, last_indent_date, indent_cycle, state_name, city
FROM silver_main
