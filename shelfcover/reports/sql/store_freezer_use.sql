-- The litres in each store's freezers per day.
-- uses: silver_unique_masters
SELECT business_date, store_name,
    count(*) AS item_count,
    sum(greatest(closing_balance, 0) * frozen_capacity_in_ltr_for_one_unit) AS consumed_space,
    available_space_in_ltr,
    available_space_in_ltr - consumed_space AS free_space,
    free_space < 0 AS over_capacity,
    CASE WHEN available_space_in_ltr > 0 THEN consumed_space / available_space_in_ltr END
        AS used_share
FROM silver_unique_masters
WHERE business_date IS NOT NULL AND closing_balance IS NOT NULL
    AND frozen_capacity_in_ltr_for_one_unit IS NOT NULL
GROUP BY business_date, store_name, available_space_in_ltr
