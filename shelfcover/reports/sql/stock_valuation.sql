-- Costs, stock value and turnover per store and month.
-- uses: identified_positions
SELECT month_start, store_name,
    round(coalesce(sum(sold), 0), 2)::DOUBLE AS goods_sold_cost,
    round(coalesce(sum(wasted), 0), 2)::DOUBLE AS wastage_cost,
    round(coalesce(sum(bought), 0), 2)::DOUBLE AS purchase_cost,
    round(coalesce(sum(latest::DECIMAL(38, 8)), 0), 2)::DOUBLE AS closing_value,
    coalesce(sum(mean), 0) AS average_value,
    CASE WHEN average_value >= 0.01 THEN goods_sold_cost / average_value END AS turnover
FROM (
    SELECT date_trunc('month', business_date)::DATE AS month_start, store_name, sku,
        sum(sales_cost::DECIMAL(38, 8)) AS sold,
        sum(shrinkage_cost::DECIMAL(38, 8)) AS wasted,
        sum(purchase_cost::DECIMAL(38, 8)) AS bought,
        arg_max(closing_cost, business_date) AS latest,
        avg(closing_cost) AS mean
    FROM identified_positions
    GROUP BY ALL
)
GROUP BY month_start, store_name
