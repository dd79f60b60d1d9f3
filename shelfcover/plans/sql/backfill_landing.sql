-- What a backfill does to each date of the landing folder.
-- uses: staged_rows
-- uses: conform_positions
WITH stored AS (
    SELECT file_date, count(*) AS row_count,
        sum(TRY_CAST(sales_qty AS DOUBLE)) FILTER (
            regexp_full_match(sales_qty, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(sales_qty AS DOUBLE))
        ) AS sales
    FROM staged_rows
    GROUP BY ALL
), written AS (
    SELECT business_date AS file_date, count(sales_qty) AS row_count,
        coalesce(sum(sales_qty), 0) AS sales
    FROM (SELECT DATE '2025-02-22' + n::INTEGER AS business_date FROM range(7) days (n))
    LEFT JOIN conform_positions USING (business_date)
    GROUP BY ALL
), dates AS (
    SELECT file_date,
        written.row_count IS NOT NULL AS in_window,
        coalesce(stored.row_count, 0) AS rows_before,
        coalesce(written.row_count, stored.row_count) AS rows_after,
        coalesce(written.sales, stored.sales, 0) AS sales_qty
    FROM stored FULL JOIN written USING (file_date)
)
SELECT file_date,
    CASE WHEN NOT in_window THEN 'untouched'
        WHEN rows_before > 0 AND rows_after > 0 THEN 'replaced'
        WHEN rows_after > 0 THEN 'created'
        WHEN rows_before > 0 THEN 'deleted'
        ELSE 'empty'
    END AS outcome,
    rows_before, rows_after, sales_qty
FROM dates
