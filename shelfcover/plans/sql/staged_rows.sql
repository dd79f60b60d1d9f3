-- The landing folder at the start, each row under the date in its file's name.
SELECT *,
    TRY_CAST(regexp_extract(source_file, 'business_date=(\d{4}-\d\d-\d\d)', 1) AS DATE) AS file_date
FROM landing_rows
