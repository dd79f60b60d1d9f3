-- Bronze and its averages, built again for every moment at which a position first came.
-- uses: replenishment_metrics
WITH firsts AS (
    SELECT business_date, store_name, sku, min(ingested_at) AS moment FROM typed_copies GROUP BY ALL
), bronze_then AS (
    SELECT moment, business_date, c.store_name, sku,
        unnest(arg_min({'item_name': item_name, 'sold': sales_qty, 'held': closing_balance},
            trust_rank))
    FROM typed_copies c
    JOIN (SELECT DISTINCT store_name, moment FROM firsts) m
        ON m.store_name = c.store_name AND ingested_at <= moment
    GROUP BY moment, business_date, c.store_name, sku
), averaged AS (
    SELECT * EXCLUDE (item_name),
        avg(sold) OVER (
            PARTITION BY moment, store_name, item_name ORDER BY business_date, sku ROWS 6 PRECEDING
        ) AS adc
    FROM bronze_then
)
SELECT business_date, store_name, sku,
    moment AS first_ingested_at,
    held / nullif(adc, 0) AS first_cover_days,
    CASE WHEN first_cover_days > skip_days THEN 0
        ELSE abs(adc * target_days - held)::VARCHAR::DECIMAL(38, 2)::DOUBLE
    END AS first_suggested_indent,
    CASE WHEN first_cover_days <= critical_days THEN 'Critical'
        WHEN first_cover_days >= excess_days THEN 'Excess'
        WHEN first_cover_days < excess_days THEN 'Normal'
    END AS first_stock_health,
    cover_days, suggested_indent, stock_health,
    first_stock_health IS DISTINCT FROM stock_health AS health_changed
FROM replenishment_metrics
JOIN firsts USING (business_date, store_name, sku)
JOIN averaged USING (moment, business_date, store_name, sku)
LEFT JOIN default_policy USING (store_region)
