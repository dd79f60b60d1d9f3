-- The stores of each reload against those of the load before it.
WITH loads AS (
    SELECT source_file, ingested_at, list_distinct(list(nullif(store_code, ''))) AS stores
    FROM raw_positions
    GROUP BY ALL
), reloads AS (
    SELECT *, lag(ingested_at) OVER file AS previous_ingested_at, lag(stores) OVER file AS earlier
    FROM loads
    WINDOW file AS (PARTITION BY source_file ORDER BY ingested_at)
)
SELECT source_file, ingested_at, previous_ingested_at,
    len(earlier) AS stores_before,
    len(stores) AS stores_after,
    stores_before - len(list_intersect(earlier, stores)) AS stores_lost,
    stores_after - len(list_intersect(earlier, stores)) AS stores_added,
    10 * stores_lost > stores_before AS is_partial
FROM reloads
WHERE previous_ingested_at IS NOT NULL
