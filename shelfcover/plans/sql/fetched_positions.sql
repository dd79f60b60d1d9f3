-- The conformed records of every run.
-- uses: unpacked_records as nested_records
-- uses: conformed_records
SELECT unnest(record_id), * EXCLUDE (record_id) FROM conformed_records
