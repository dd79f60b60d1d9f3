-- The items whose cover ends before the next order date.
-- uses: selling_positions
SELECT store_name, sku, item_name, criticality, business_date, cover_days,
    business_date + floor(greatest(cover_days, 0))::INTEGER AS run_out_date,
    upcoming_indent_date,
    (upcoming_indent_date - business_date - cover_days) * adc_7_days AS shortfall_qty
FROM (
    SELECT *,
        greatest(1, ceil((DATE '2025-03-10' - last_indent_date) / indent_cycle)) AS cycles,
        last_indent_date + (cycles * indent_cycle)::INTEGER AS upcoming_indent_date
    FROM selling_positions
    WHERE indent_cycle > 0
)
WHERE cover_days < upcoming_indent_date - business_date
