-- The runs of each SKU's most common daily description.
-- uses: bronze_full_build
WITH votes AS (
    SELECT sku, business_date, item_name, category, measuring_unit, count(*) AS stores
    FROM bronze_full_build
    WHERE sku IS NOT NULL AND business_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT *, [item_name, category, measuring_unit] AS description FROM votes
    QUALIFY row_number() OVER (
        PARTITION BY sku, business_date ORDER BY stores DESC, item_name, category, measuring_unit
    ) = 1
), changes AS (
    SELECT * FROM days
    QUALIFY description
        IS DISTINCT FROM lag(description) OVER (PARTITION BY sku ORDER BY business_date)
)
SELECT sku,
    (row_number() OVER versions)::INTEGER AS version_no,
    item_name, category, measuring_unit,
    business_date AS valid_from,
    lead(business_date) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY sku ORDER BY business_date)
