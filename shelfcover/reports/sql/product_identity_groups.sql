-- Each SKU with the least SKU that it can reach through shared names.
-- uses: bronze_full_build
-- uses: product_names
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT sku, nullif(product_name, '') AS product_name
    FROM bronze_full_build LEFT JOIN product_names USING (item_name)
    WHERE sku IS NOT NULL
), reach AS (
    SELECT sku, sku AS reached FROM uses
    UNION
    SELECT reach.sku, other.sku
    FROM reach JOIN uses own ON own.sku = reached JOIN uses other USING (product_name)
), members AS (
    SELECT sku, min(reached) AS group_sku FROM reach GROUP BY ALL
)
SELECT *
FROM members
JOIN (
    SELECT group_sku, count(DISTINCT sku) AS sku_count, count(DISTINCT product_name) AS name_count
    FROM members JOIN uses USING (sku)
    GROUP BY ALL
) USING (group_sku)
