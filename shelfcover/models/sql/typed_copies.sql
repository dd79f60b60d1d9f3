-- Every raw row, typed, and ranked among the copies of its position.
-- uses: raw_rows
SELECT business_date, store_name, store_code, branch_labels, sku,
    item_type, category, item_name, measuring_unit, COLUMNS('^(opening|closing)'), activity,
    COLUMNS('^(yield|sales|returns|voided|purchase|audit|adjustment|shrinkage|transfer|house)'),
    source_file, load_dt, ingested_at, is_new, sku_text,
    row_number() OVER (
        PARTITION BY business_date, store_name, sku
        ORDER BY load_dt DESC NULLS FIRST, ingested_at DESC, is_complete DESC,
            store_code, call_id, element_no, row_id
    ) AS trust_rank
FROM (
    SELECT
        CASE WHEN regexp_full_match(r.business_date, '\d{4}-\d\d-\d\d') AND r.business_date > '0001'
            THEN TRY_CAST(r.business_date AS DATE) END AS business_date,
        store_name, store_code, branch_labels,
        CASE WHEN regexp_full_match(r.sku, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(r.sku, ' ') AS DECIMAL(38, 0)) END AS sku,
        item_type, category, item_name, measuring_unit, activity,
        CASE WHEN regexp_full_match(
                    COLUMNS('.*_(qty|cost|balance)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(COLUMNS('.*_(qty|cost|balance)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('.*_(qty|cost|balance)$') AS DOUBLE) END AS "\0",
        source_file, load_dt, ingested_at, call_id, element_no, row_id, is_new,
        r.house_consumed_cost IS NOT NULL AS is_complete,
        r.sku AS sku_text
    FROM raw_rows r
)
