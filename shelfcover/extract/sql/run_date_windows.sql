-- The dates of each run, or why it is rejected.
WITH settings AS (
    SELECT run_id,
        coalesce(start_date, '') <> '' AS has_start,
        coalesce(end_date, '') <> '' AS has_end,
        CASE WHEN regexp_full_match(COLUMNS('(start|end)_date'), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(COLUMNS('(start|end)_date') AS DATE) END AS "\0",
        coalesce(nullif(days_back, 0), 5) AS n,
        timezone(zones.name, timezone('UTC', started_at))::DATE
            - coalesce(exclude_today, true)::INTEGER AS newest
    FROM extract_runs
    LEFT JOIN pg_timezone_names() zones ON zones.name = coalesce(time_zone, 'UTC')
), windows AS (
    SELECT run_id,
        CASE WHEN has_start <> has_end THEN 'lone_bound'
            WHEN has_start AND (start_date IS NULL OR end_date IS NULL) THEN 'bad_date'
            WHEN has_start AND end_date < start_date THEN 'reversed'
            WHEN NOT has_start AND n < 0 THEN 'bad_days_back'
            WHEN NOT has_start AND newest IS NULL THEN 'bad_time_zone'
            ELSE 'ok'
        END AS status,
        if(has_start, end_date, newest) AS last_date,
        if(has_start, end_date - start_date + 1, n) AS day_count
    FROM settings
)
SELECT run_id, last_date - unnest(range(day_count))::INTEGER AS business_date, status
FROM windows WHERE status = 'ok'
UNION ALL
SELECT run_id, NULL, status FROM windows WHERE status <> 'ok'
