-- The rows of a full build that the merged table lacks.
-- uses: bronze_full_build
-- uses: bronze_incremental_merge
WITH missed AS (
    FROM bronze_full_build EXCEPT FROM bronze_incremental_merge
), restated AS (
    SELECT * EXCLUDE (source_file, load_dt, ingested_at) FROM missed
    EXCEPT SELECT * EXCLUDE (source_file, load_dt, ingested_at) FROM bronze_incremental_merge
)
SELECT n.business_date, n.store_name, n.sku,
    CASE WHEN o.source_file IS NULL THEN 'insert'
        WHEN EXISTS (
            FROM restated r
            WHERE (r.business_date, r.store_name, r.sku)
                IS NOT DISTINCT FROM (n.business_date, n.store_name, n.sku)
        ) THEN 'update'
        ELSE 'lineage'
    END AS change_type,
    n.source_file, n.load_dt, n.ingested_at,
    o.sales_qty AS old_sales_qty, n.sales_qty AS new_sales_qty,
    o.closing_balance AS old_closing_balance, n.closing_balance AS new_closing_balance
FROM missed n
LEFT JOIN bronze_incremental_merge o
    ON (o.business_date, o.store_name, o.sku)
        IS NOT DISTINCT FROM (n.business_date, n.store_name, n.sku)
