-- The pages that each request reaches by following its cursor.
-- uses: page_requests
WITH RECURSIVE answers AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS page
    FROM activity_pages
    QUALIFY row_number() OVER (
        PARTITION BY run_id, store_code, business_date, page_key ORDER BY call_id DESC
    ) = 1
), links AS (
    SELECT run_id, store_code, business_date, call_id, page_key, page,
        nullif(page ->> '$.lastKey', '') AS next_key
    FROM answers
    WHERE json_type(page) IN ('OBJECT', 'NULL')
), walk AS (
    SELECT links.*, []::VARCHAR[] AS followed
    FROM links SEMI JOIN page_requests USING (run_id, store_code, business_date)
    WHERE page_key IS NULL
    UNION ALL
    SELECT links.*, list_append(followed, links.page_key)
    FROM walk JOIN links USING (run_id, store_code, business_date)
    WHERE links.page_key = walk.next_key AND NOT list_contains(followed, walk.next_key)
)
SELECT * EXCLUDE (followed) FROM walk
