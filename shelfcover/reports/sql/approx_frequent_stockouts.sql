-- The SKUs with at least half a percent of all stockout days.
-- uses: identified_positions
SELECT sku, count(*) AS stockout_days, (sum(count(*)) OVER ())::BIGINT AS total_stockouts
FROM identified_positions
WHERE closing_balance <= 0
GROUP BY sku
QUALIFY 200 * stockout_days >= total_stockouts
