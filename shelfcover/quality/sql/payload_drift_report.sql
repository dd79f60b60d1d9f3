-- The fields that raw rows fill.
WITH documents AS (
    SELECT DISTINCT extra_fields,
        CASE WHEN json_valid(extra_fields) THEN extra_fields::JSON END AS document
    FROM raw_positions
), extra_keys AS (
    SELECT extra_fields, entry.key AS field_name
    FROM documents, LATERAL json_each(document) entry
    WHERE json_type(document) = 'OBJECT'
    GROUP BY ALL
    HAVING last(entry.type ORDER BY entry.id) <> 'NULL'
), filled AS (
    SELECT source_file, ingested_at, field_name, true AS in_contract
    FROM raw_positions UNPIVOT (cell FOR field_name IN (
        COLUMNS(* EXCLUDE (row_id, source_file, load_dt, ingested_at, extra_fields))
    ))
    UNION ALL
    SELECT source_file, ingested_at, field_name, false
    FROM raw_positions JOIN extra_keys USING (extra_fields)
)
SELECT field_name, in_contract,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM filled
GROUP BY ALL
