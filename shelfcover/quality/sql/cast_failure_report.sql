-- Null, blank and unreadable values per file and typed column.
WITH cells AS (
    SELECT source_file, column_name, cell, trim(cell, ' ') = '' AS is_blank,
        CASE WHEN column_name = 'business_date'
                THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell > '0001'
                    AND TRY_CAST(cell AS DATE) IS NOT NULL
            WHEN NOT regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN false
            WHEN column_name = 'sku' THEN TRY_CAST(trim(cell, ' ') AS DECIMAL(38, 0)) IS NOT NULL
            ELSE isfinite(TRY_CAST(cell AS DOUBLE)) IS TRUE
        END AS is_readable
    FROM raw_positions UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS('^(business_date|sku|.*_(qty|cost|balance))$'))
    )
)
SELECT source_file, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (is_blank) AS blank_count,
    count(*) FILTER (NOT is_blank AND NOT is_readable) AS bad_count,
    min(cell) FILTER (NOT is_blank AND NOT is_readable) AS bad_example
FROM cells
GROUP BY ALL
