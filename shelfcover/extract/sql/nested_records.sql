-- The records to conform.
SELECT * FROM position_records
