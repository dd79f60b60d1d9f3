-- The runs of each store code's most common daily name.
-- uses: silver_main
-- uses: silver_unique_masters
WITH votes AS (
    SELECT business_date, store_name, count(*) AS positions,
        upper(regexp_replace(store_code, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS code
    FROM bronze_full_build SEMI JOIN silver_main USING (store_name)
    WHERE business_date IS NOT NULL AND store_name <> ''
    GROUP BY ALL
), days AS (
    SELECT * FROM votes WHERE code <> ''
    QUALIFY row_number() OVER (
        PARTITION BY code, business_date ORDER BY positions DESC, store_name
    ) = 1
), changes AS (
    SELECT * FROM days
    QUALIFY store_name
        IS DISTINCT FROM lag(store_name) OVER (PARTITION BY code ORDER BY business_date)
)
SELECT code AS store_code,
    (row_number() OVER versions)::INTEGER AS version_no,
    store_key::VARCHAR AS store_key,
    store_name, store_region, outlet_type, field_coach, area_coach,
    business_date AS valid_from,
    lead(business_date) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
JOIN (SELECT DISTINCT store_name, store_key FROM silver_main) USING (store_name)
JOIN (
    SELECT DISTINCT store_name, store_region, outlet_type, field_coach, area_coach
    FROM silver_unique_masters
) USING (store_name)
WINDOW versions AS (PARTITION BY code ORDER BY business_date)
