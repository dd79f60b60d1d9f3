-- The raw history and, as its new rows, the whole landing folder.
-- uses: landed_rows
SELECT *, false AS is_new FROM raw_positions
UNION ALL BY NAME
SELECT *, file_date AS load_dt, TIMESTAMP '2025-03-10 18:00:00' AS ingested_at, true AS is_new
FROM landed_rows
