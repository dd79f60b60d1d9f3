-- The fetched records without their JSON text, whose layout isn't fixed.
-- uses: fetched_records
SELECT call_id, element_no, run_id, store_code, business_date,
    record ->> '$.skuCode' AS sku,
    record ->> '$.itemName' AS item_name,
    coalesce(json_array_length(record, '$.activities'), 0)::INTEGER AS activity_count
FROM fetched_records
