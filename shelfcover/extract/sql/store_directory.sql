-- The first entry of each canonical code.
SELECT code AS store_code,
    coalesce(store_name, '') AS store_name,
    CASE WHEN store_name ILIKE '%warehouse%' THEN 'Central Store' ELSE 'Outlet' END AS branch_labels
FROM (
    SELECT *,
        upper(regexp_replace(store_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS code
    FROM store_list
)
WHERE code <> ''
QUALIFY row_number() OVER (PARTITION BY code ORDER BY list_pos) = 1
