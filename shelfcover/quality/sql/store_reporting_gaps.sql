-- The stretches between two days of a store that hold a day of some other store.
-- uses: bronze_full_build
WITH store_days AS (
    SELECT DISTINCT store_name, business_date
    FROM bronze_full_build
    WHERE business_date IS NOT NULL
        AND store_name NOT IN ('Loading...', '#REF!', 'Retired Store', 'Retired Store' || chr(10))
), stretches AS (
    SELECT store_name,
        lag(business_date) OVER (PARTITION BY store_name ORDER BY business_date) + 1 AS start_date,
        business_date - 1 AS end_date
    FROM store_days
)
SELECT store_name, start_date, end_date, count(*) AS missed_days
FROM stretches
JOIN (SELECT DISTINCT business_date FROM store_days)
    ON business_date BETWEEN start_date AND end_date
GROUP BY ALL
