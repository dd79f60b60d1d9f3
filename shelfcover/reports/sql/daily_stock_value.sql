-- On each day, the latest valued position of each store and SKU that is at most 27 days old.
-- uses: identified_positions
WITH valued AS (
    SELECT business_date AS reported, store_name, sku, category, closing_cost
    FROM identified_positions
    WHERE closing_cost IS NOT NULL
), standing AS (
    SELECT * FROM (SELECT *, reported + unnest(range(28))::INTEGER AS business_date FROM valued)
    WHERE business_date <= (SELECT max(reported) FROM valued)
    QUALIFY reported = max(reported) OVER (PARTITION BY business_date, store_name, sku)
)
SELECT business_date, category,
    count(*) AS position_count,
    count(*) FILTER (reported < business_date) AS carried_count,
    round(sum(closing_cost::DECIMAL(38, 8)), 2)::DOUBLE AS stock_value
FROM standing
GROUP BY ALL
