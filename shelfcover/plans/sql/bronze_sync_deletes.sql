-- The positions whose winner isn't from the newest load of its file.
-- uses: typed_copies
SELECT business_date, store_name, sku,
    if(bool_or(is_live), 'update', 'delete') AS change_type,
    first(source_file ORDER BY trust_rank) AS old_source_file,
    first(closing_balance ORDER BY trust_rank) AS old_closing_balance,
    first(source_file ORDER BY trust_rank) FILTER (is_live) AS new_source_file,
    first(closing_balance ORDER BY trust_rank) FILTER (is_live) AS new_closing_balance
FROM (
    SELECT *, ingested_at = max(ingested_at) OVER (PARTITION BY source_file) AS is_live
    FROM typed_copies
)
GROUP BY ALL
HAVING NOT first(is_live ORDER BY trust_rank)
