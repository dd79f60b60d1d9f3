-- Transfers out against transfers in, per SKU and day.
-- uses: identified_positions
SELECT *, sum(imbalance_qty) OVER (PARTITION BY sku ORDER BY business_date) AS open_qty
FROM (
    SELECT sku, business_date,
        coalesce(sum(transfer_out_qty), 0) AS sent_qty,
        coalesce(sum(transfer_in_qty), 0) AS received_qty,
        count(*) FILTER (transfer_out_qty <> 0) AS sending_stores,
        count(*) FILTER (transfer_in_qty <> 0) AS receiving_stores,
        sent_qty - received_qty AS imbalance_qty
    FROM identified_positions
    GROUP BY sku, business_date
    HAVING sending_stores + receiving_stores > 0
)
