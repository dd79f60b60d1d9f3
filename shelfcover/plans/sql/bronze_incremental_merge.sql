-- Bronze from the older rows, overlaid with the best of the rows within its lookback.
-- uses: typed_copies
WITH stored AS (
    SELECT * FROM typed_copies WHERE NOT is_new
    QUALIFY row_number() OVER (PARTITION BY business_date, store_name, sku ORDER BY trust_rank) = 1
), taken AS (
    SELECT * FROM typed_copies
    WHERE load_dt >= (SELECT max(load_dt) - 8 FROM stored)
        OR (SELECT max(load_dt) FROM stored) IS NULL
)
SELECT * EXCLUDE (is_new, sku_text, trust_rank, turn)
FROM (SELECT *, 1 AS turn FROM taken UNION ALL SELECT *, 2 FROM stored)
QUALIFY row_number() OVER (
    PARTITION BY business_date, store_name, sku ORDER BY turn, trust_rank
) = 1
