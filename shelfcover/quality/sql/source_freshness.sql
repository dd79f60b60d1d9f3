-- The graded age of the newest load at three times.
SELECT *,
    date_diff('microsecond', newest_ingested_at, checked_at) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 26 THEN 'pass'
        WHEN age_hours <= 30 THEN 'warn'
        ELSE 'error'
    END AS status
FROM (
    SELECT TIMESTAMP '2025-03-10' + to_hours(unnest([12, 16, 20])) AS checked_at,
        (SELECT max(ingested_at) FROM raw_positions) AS newest_ingested_at
)
