-- The arrivals after which a position's best known sales or closing balance is another.
-- uses: typed_copies
WITH known AS (
    SELECT DISTINCT business_date, store_name, sku, ingested_at,
        arg_min([sales_qty, closing_balance], trust_rank) OVER (
            PARTITION BY business_date, store_name, sku ORDER BY ingested_at
        ) AS figures
    FROM typed_copies
    WHERE business_date IS NOT NULL AND store_name IS NOT NULL AND sku IS NOT NULL
)
SELECT business_date, store_name, sku, ingested_at,
    earlier[1] AS old_sales_qty, figures[1] AS new_sales_qty,
    earlier[2] AS old_closing_balance, figures[2] AS new_closing_balance,
    (ingested_at::DATE - business_date)::INTEGER AS days_late
FROM (
    SELECT *,
        lag(figures) OVER (PARTITION BY business_date, store_name, sku ORDER BY ingested_at)
            AS earlier
    FROM known
)
WHERE earlier IS NOT NULL AND earlier IS DISTINCT FROM figures
