-- Averages and item attributes by product name instead of spelling.
-- uses: bronze_full_build
-- uses: product_names
WITH items AS (
    SELECT product_name, criticality, case_size
    FROM item_category JOIN product_names USING (item_name)
    QUALIFY row_number() OVER (
        PARTITION BY product_name ORDER BY criticality, frozen_ambient, case_size
    ) = 1
)
SELECT business_date, store_name, sku, product_name, criticality, case_size, sales_qty,
    avg(sales_qty) OVER (series ROWS 6 PRECEDING) AS adc_7_days,
    avg(sales_qty) OVER (series ROWS 27 PRECEDING) AS adc_28_days
FROM bronze_full_build
LEFT JOIN product_names USING (item_name)
LEFT JOIN items USING (product_name)
WHERE store_name IS NOT NULL
WINDOW series AS (PARTITION BY store_name, product_name ORDER BY business_date, sku)
