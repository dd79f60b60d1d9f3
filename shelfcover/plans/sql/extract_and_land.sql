-- The final landing folder with its measures parsed.
-- uses: landed_rows
WITH parsed AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(qty|cost|balance)$')),
        CASE WHEN regexp_full_match(
                    COLUMNS('.*_(qty|cost|balance)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(COLUMNS('.*_(qty|cost|balance)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('.*_(qty|cost|balance)$') AS DOUBLE) END AS "\0"
    FROM landed_rows
)
SELECT file_date, business_date, store_name, store_code, branch_labels, sku,
    item_type, category, item_name, measuring_unit, COLUMNS('^(opening|closing)'), activity,
    COLUMNS('^(yield|sales|returns|voided|purchase|audit|adjustment|shrinkage|transfer|house)')
FROM parsed
