-- The movements per date and type.
-- uses: activity_lines
SELECT business_date, activity_type,
    coalesce(activity_type IN (
        'Sales', 'Voided', 'Purchase', 'Audit', 'Adjustment', 'Shrinkage',
        'Transfer In', 'Transfer Out'
    ), false) AS is_mapped,
    count(*) AS line_count,
    count(DISTINCT record_id) AS record_count,
    round(sum(quantity::DECIMAL(38, 8)), 2)::DOUBLE AS quantity,
    round(sum(line_cost::DECIMAL(38, 8)), 2)::DOUBLE AS line_cost
FROM activity_lines
GROUP BY ALL
