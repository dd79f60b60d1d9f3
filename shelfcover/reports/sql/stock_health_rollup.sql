-- Bands and suggested orders per day at four levels.
-- uses: inventory_summary
SELECT business_date,
    CASE grouping(store_region, area_coach, field_coach)
        WHEN 0 THEN 'field_coach' WHEN 1 THEN 'area_coach' WHEN 3 THEN 'region' ELSE 'chain'
    END AS rollup_level,
    store_region, area_coach, field_coach,
    count(*) AS position_count,
    count(DISTINCT store_name) AS store_count,
    count(*) FILTER (stock_health = 'Critical') AS critical_count,
    count(*) FILTER (stock_health = 'Normal') AS normal_count,
    count(*) FILTER (stock_health = 'Excess') AS excess_count,
    count(*) FILTER (stock_health IS NULL) AS unbanded_count,
    coalesce(sum(suggested_indent), 0) AS suggested_indent
FROM inventory_summary
GROUP BY business_date, ROLLUP (store_region, area_coach, field_coach)
