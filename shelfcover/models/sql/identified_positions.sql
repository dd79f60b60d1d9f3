-- The positions whose date, store and SKU are all known.
-- uses: bronze_full_build
SELECT *
FROM bronze_full_build
WHERE business_date IS NOT NULL AND store_name IS NOT NULL AND sku IS NOT NULL
