-- Each record with a valid date, flat, under its id.
-- uses: store_directory
-- uses: located_records
-- uses: activity_lines
WITH totals AS (
    FROM (SELECT record_id, activity_type, quantity, line_cost FROM activity_lines)
    PIVOT (
        sum(quantity) AS qty, sum(line_cost) AS cost FOR activity_type IN (
            'Sales' AS sales, 'Voided' AS voided, 'Purchase' AS purchase,
            'Audit' AS audit_variance, 'Adjustment' AS adjustment, 'Shrinkage' AS shrinkage,
            'Transfer In' AS transfer_in, 'Transfer Out' AS transfer_out
        )
    )
), own_fields AS (
    SELECT record_id, business_date, store_code,
        coalesce(COLUMNS('^(sku|item_type|category|item_name|measuring_unit|activity)$'), '')
            AS "\0",
        CASE WHEN regexp_full_match(
                    COLUMNS('.*_(qty|cost|balance)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(COLUMNS('.*_(qty|cost|balance)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('.*_(qty|cost|balance)$') AS DOUBLE) END AS "\0"
    FROM located_records
    WHERE business_date IS NOT NULL
)
SELECT record_id, business_date,
    coalesce(store_name, '') AS store_name,
    store_code,
    coalesce(branch_labels, 'Outlet') AS branch_labels,
    sku, item_type, category, item_name, measuring_unit, activity,
    coalesce(COLUMNS('.*_(qty|cost|balance)$'), 0) AS "\0"
FROM own_fields
LEFT JOIN totals USING (record_id)
LEFT JOIN store_directory USING (store_code)
