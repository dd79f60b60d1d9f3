-- The positions that are scored, and whether they ran out within a week.
-- uses: identified_positions
SELECT business_date, store_name, sku,
    EXISTS (
        FROM identified_positions later
        WHERE later.store_name = scored.store_name AND later.sku = scored.sku
            AND later.business_date - scored.business_date BETWEEN 1 AND 7
            AND later.closing_balance <= 0
    ) AS ran_out
FROM identified_positions scored
WHERE closing_balance > 0 AND business_date BETWEEN DATE '2025-02-23' AND DATE '2025-03-01'
