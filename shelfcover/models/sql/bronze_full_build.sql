-- The most trustworthy copy of each position.
-- uses: typed_copies
SELECT * EXCLUDE (is_new, sku_text, trust_rank)
FROM typed_copies
WHERE trust_rank = 1
