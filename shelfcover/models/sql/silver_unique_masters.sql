-- Positions with one row of each master, and the averages.
-- uses: bronze_full_build
-- uses: store_master_dedup
WITH regions AS (
    SELECT store_name, min(store_region) AS store_region FROM outlet_category GROUP BY ALL
), items AS (
    SELECT * FROM item_category
    QUALIFY row_number() OVER (
        PARTITION BY item_name ORDER BY criticality, frozen_ambient, case_size
    ) = 1
), volumes AS (
    SELECT item_name, min(frozen_capacity_in_ltr_for_one_unit) AS litres
    FROM item_freezer_volume GROUP BY ALL
), freezers AS (
    SELECT outlet_name AS store_name, min(available_space_in_ltr) AS available_space_in_ltr
    FROM freezer_capacity GROUP BY ALL
), cycles AS (
    SELECT * FROM indent_cycles
    QUALIFY row_number() OVER (
        PARTITION BY store_name ORDER BY last_indent_date DESC NULLS LAST, indent_cycle
    ) = 1
)
SELECT business_date, store_name, sku, item_name, category, closing_balance, sales_qty,
    avg(sales_qty) OVER (series ROWS 6 PRECEDING) AS adc_7_days,
    avg(sales_qty) OVER (series ROWS 27 PRECEDING) AS adc_28_days,
    store_region, criticality, frozen_ambient, case_size,
    litres AS frozen_capacity_in_ltr_for_one_unit, available_space_in_ltr,
    outlet_type, field_coach, area_coach, city, state_name, last_indent_date, indent_cycle
FROM bronze_full_build
LEFT JOIN regions USING (store_name)
LEFT JOIN items USING (item_name)
LEFT JOIN volumes USING (item_name)
LEFT JOIN freezers USING (store_name)
LEFT JOIN cycles USING (store_name)
LEFT JOIN store_master_dedup ON upper(outlet_name) = upper(store_name)
WHERE store_name IS NOT NULL
WINDOW series AS (PARTITION BY store_name, item_name ORDER BY business_date, sku)
