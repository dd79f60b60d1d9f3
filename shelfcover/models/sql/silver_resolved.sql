-- Positions with every matching master row, and the averages over these joined rows.
-- uses: bronze_full_build
-- uses: store_master_dedup
SELECT b.* EXCLUDE (source_file, load_dt, ingested_at),
    avg(sales_qty) OVER (series ROWS 6 PRECEDING) AS adc_7_days,
    avg(sales_qty) OVER (series ROWS 27 PRECEDING) AS adc_28_days,
    store_region, criticality, frozen_ambient, case_size, frozen_capacity_in_ltr_for_one_unit,
    available_space_in_ltr, outlet_type, field_coach, area_coach, city, state_name,
    last_indent_date, indent_cycle, source_file, load_dt, ingested_at
FROM bronze_full_build b
LEFT JOIN outlet_category o ON o.store_name = b.store_name
LEFT JOIN item_category i ON i.item_name = b.item_name
LEFT JOIN item_freezer_volume v ON v.item_name = b.item_name
LEFT JOIN freezer_capacity f ON f.outlet_name = b.store_name
LEFT JOIN store_master_dedup m ON upper(m.outlet_name) = upper(b.store_name)
LEFT JOIN indent_cycles c ON c.store_name = b.store_name
WHERE b.store_name IS NOT NULL
WINDOW series AS (
    PARTITION BY b.store_name, b.item_name
    ORDER BY business_date, sku, store_region, criticality, frozen_ambient, case_size,
        frozen_capacity_in_ltr_for_one_unit, available_space_in_ltr, outlet_type, field_coach,
        area_coach, city, state_name, last_indent_date, indent_cycle
)
