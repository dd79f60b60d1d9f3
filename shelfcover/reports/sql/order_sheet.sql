-- Suggested orders in whole cases.
-- uses: selling_positions
SELECT store_name, sku, business_date, item_name, suggested_indent, case_size,
    CASE WHEN case_size > 0 THEN ceil(suggested_indent / case_size)::BIGINT END AS order_cases,
    if(case_size > 0, order_cases * case_size, suggested_indent) AS order_qty
FROM selling_positions
WHERE suggested_indent > 0
