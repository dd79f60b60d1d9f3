-- One row per movement.
-- uses: located_records
SELECT record_id, element_no, store_code, business_date, sku, activity_type,
    CASE WHEN regexp_full_match(
                COLUMNS('quantity|line_cost'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(COLUMNS('quantity|line_cost') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('quantity|line_cost') AS DOUBLE) ELSE 0 END AS "\0"
FROM (
    SELECT *, line.type AS activity_type, line.quantity AS quantity, line.cost AS line_cost
    FROM (
        SELECT record_id, store_code, business_date, sku,
            (generate_subscripts(activities, 1) - 1)::INTEGER AS element_no,
            unnest(activities) AS line
        FROM located_records
    )
    WHERE line IS NOT NULL
)
