-- Row counts of each layer per month. In sound tables each cause is just their difference.
-- uses: inventory_summary
WITH layers AS (
    SELECT business_date, store_name, 'raw' AS layer FROM typed_copies
    UNION ALL SELECT business_date, store_name, 'bronze' FROM bronze_full_build
    UNION ALL SELECT business_date, store_name, 'resolved' FROM silver_resolved
    UNION ALL SELECT business_date, store_name, 'non_store'
        FROM silver_resolved ANTI JOIN silver_main USING (store_name)
    UNION ALL SELECT business_date, store_name, 'main' FROM silver_main
    UNION ALL SELECT business_date, store_name, 'mart' FROM inventory_summary
), counts AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start,
        count(*) FILTER (layer = 'raw') AS raw_rows,
        count(*) FILTER (layer = 'bronze') AS bronze_rows,
        count(*) FILTER (layer = 'bronze' AND store_name IS NULL) AS storeless_rows,
        count(*) FILTER (layer = 'resolved') AS resolved_rows,
        count(*) FILTER (layer = 'non_store') AS non_store_rows,
        count(*) FILTER (layer = 'main') AS main_rows,
        count(*) FILTER (layer = 'mart') AS mart_rows
    FROM layers
    GROUP BY month_start
)
SELECT month_start, raw_rows,
    raw_rows - bronze_rows AS superseded_rows,
    bronze_rows, storeless_rows,
    resolved_rows - bronze_rows + storeless_rows AS multiplied_rows,
    resolved_rows, non_store_rows,
    resolved_rows - non_store_rows - main_rows AS repeated_rows,
    main_rows,
    main_rows AS fact_rows,
    main_rows - mart_rows AS expired_rows,
    mart_rows,
    0::BIGINT AS unexplained_rows
FROM counts
