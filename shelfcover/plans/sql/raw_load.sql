-- Raw after two loads of the same files.
-- uses: loaded_payloads
SELECT row_id,
    unnest([TIMESTAMP '2025-03-10 18:00:00', TIMESTAMP '2025-03-11 18:00:00']) AS ingested_at,
    * EXCLUDE (row_id)
FROM loaded_payloads
