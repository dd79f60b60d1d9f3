-- Nested records with a canonical store code and a typed date.
-- uses: nested_records
SELECT * REPLACE (
    upper(
        regexp_replace(coalesce(store_code, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    ) AS store_code,
    CASE WHEN regexp_full_match(business_date, '\d{4}-\d\d-\d\d') AND business_date > '0001'
        THEN TRY_CAST(business_date AS DATE) END AS business_date
)
FROM nested_records
