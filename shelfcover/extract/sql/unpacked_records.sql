-- The fetched records in the shape of nested ones.
-- uses: fetched_records
SELECT {'run_id': run_id, 'call_id': call_id, 'element_no': element_no} AS record_id,
    store_code,
    business_date::VARCHAR AS business_date,
    record ->> '$.skuCode' AS sku,
    record ->> '$.itemType' AS item_type,
    record ->> '$.categoryName' AS category,
    record ->> '$.itemName' AS item_name,
    record ->> '$.measuringUnit' AS measuring_unit,
    record ->> '$.activity' AS activity,
    record ->> '$.openingBalance' AS opening_balance,
    record ->> '$.openingCost' AS opening_cost,
    record ->> '$.closingBalance' AS closing_balance,
    record ->> '$.closingCost' AS closing_cost,
    record ->> '$.Yield' AS yield_qty,
    record ->> '$.Returns' AS returns_qty,
    record ->> '$.Returns_Cost' AS returns_cost,
    record ->> '$.Housemade' AS housemade_qty,
    record ->> '$.Housemade_Cost' AS housemade_cost,
    record ->> '$.House_Consumed' AS house_consumed_qty,
    record ->> '$.House_Consumed_Cost' AS house_consumed_cost,
    [
        {'type': a ->> '$.type', 'quantity': a ->> '$.quantity', 'cost': a ->> '$.cost'}
        FOR a IN json_extract(record, '$.activities[*]')
    ] AS activities
FROM fetched_records
