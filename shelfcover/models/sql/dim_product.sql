-- Product keys with their cleaned names.
-- uses: silver_main
SELECT DISTINCT product_key::VARCHAR AS product_key,
    item_name,
    TIMESTAMP '2025-03-10 18:00:00' AS audit_row_create_date,
    TIMESTAMP '2025-03-10 18:00:00' AS audit_row_modified_date
FROM silver_main
WHERE product_key IS NOT NULL
