-- The loads that lie behind the lookback when they arrive.
WITH loads AS (
    SELECT source_file, load_dt, ingested_at, count(*) AS row_count FROM raw_positions GROUP BY ALL
)
SELECT * EXCLUDE (row_count), (high_water_mark - load_dt)::INTEGER AS days_behind, row_count
FROM (
    SELECT *,
        (SELECT max(load_dt) FROM loads earlier WHERE earlier.ingested_at < loads.ingested_at)
            AS high_water_mark
    FROM loads
)
WHERE high_water_mark IS NOT NULL AND (load_dt IS NULL OR days_behind > 8)
