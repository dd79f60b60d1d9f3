-- Typed keys with several identities in their winner's load.
-- uses: typed_copies
SELECT business_date, store_name, sku,
    count(DISTINCT [store_code, sku_text]) AS identity_count,
    count(DISTINCT [store_code]) AS store_code_count,
    count(DISTINCT [sku_text]) AS sku_text_count,
    first(store_code ORDER BY trust_rank) AS kept_store_code,
    first(sku_text ORDER BY trust_rank) AS kept_sku_text
FROM (
    SELECT * FROM typed_copies
    WINDOW copies AS (PARTITION BY business_date, store_name, sku ORDER BY trust_rank)
    QUALIFY source_file = first_value(source_file) OVER copies
        AND ingested_at = first_value(ingested_at) OVER copies
)
GROUP BY ALL
HAVING identity_count > 1
