-- The nested records in the fixed layout of a position.
-- uses: conformed_records
SELECT business_date, store_name, store_code, branch_labels, sku,
    item_type, category, item_name, measuring_unit, COLUMNS('^(opening|closing)'), activity,
    yield_qty, COLUMNS('^sales'), COLUMNS('^returns'),
    COLUMNS('^(voided|purchase|audit|adjustment|shrinkage|transfer)'), COLUMNS('^house')
FROM conformed_records
