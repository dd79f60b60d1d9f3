-- The raw history. A row is new if it came after the run that incremental queries start from.
SELECT *,
    NULL::BIGINT AS call_id,
    NULL::BIGINT AS element_no,
    ingested_at >= TIMESTAMP '2025-03-03' AS is_new
FROM raw_positions
