-- What one load adds to raw, apart from its time.
-- uses: staged_rows
SELECT row_id, source_file, file_date AS load_dt,
    list_count([*COLUMNS(* EXCLUDE (row_id, source_file, file_date))])::INTEGER AS field_count,
    business_date, store_name, sku, closing_balance, lot_code
FROM staged_rows
