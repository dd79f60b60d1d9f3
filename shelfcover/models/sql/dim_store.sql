-- Stores with their region, type and coaches.
-- uses: silver_main
SELECT DISTINCT store_key::VARCHAR AS store_key,
    store_name, store_region, outlet_type, field_coach, area_coach,
    TIMESTAMP '2025-03-10 18:00:00' AS audit_row_create_date,
    TIMESTAMP '2025-03-10 18:00:00' AS audit_row_modified_date
FROM silver_main
WHERE store_key IS NOT NULL
