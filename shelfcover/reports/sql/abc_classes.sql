-- Each store's items by their share of its cost of sales.
-- uses: identified_positions
WITH items AS (
    SELECT store_name, sku, round(sum(sales_cost::DECIMAL(38, 8)), 2) AS amount
    FROM identified_positions
    GROUP BY ALL
    HAVING amount > 0
), ranked AS (
    SELECT *,
        row_number() OVER by_value AS place,
        sum(amount) OVER by_value AS running,
        sum(amount) OVER (PARTITION BY store_name) AS total
    FROM items
    WINDOW by_value AS (PARTITION BY store_name ORDER BY amount DESC, sku)
)
SELECT store_name, sku,
    amount::DOUBLE AS consumption_value,
    place::INTEGER AS value_rank,
    running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (running - amount) < 80 * total THEN 'A'
        WHEN 100 * (running - amount) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
