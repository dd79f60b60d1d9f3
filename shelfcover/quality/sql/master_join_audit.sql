-- The names that each sheet misses or repeats.
-- uses: bronze_full_build
-- uses: store_master_dedup
WITH stores AS (
    SELECT store_name AS lookup_name, count(*) AS position_rows
    FROM bronze_full_build WHERE store_name IS NOT NULL GROUP BY ALL
), items AS (
    SELECT item_name AS lookup_name, count(*) AS position_rows
    FROM bronze_full_build WHERE store_name IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT *, 'outlet_category' AS master_name,
        (SELECT count(*) FROM outlet_category WHERE store_name = lookup_name) AS match_count
    FROM stores
    UNION ALL SELECT *, 'freezer_capacity',
        (SELECT count(*) FROM freezer_capacity WHERE outlet_name = lookup_name) FROM stores
    UNION ALL SELECT *, 'indent_cycles',
        (SELECT count(*) FROM indent_cycles WHERE store_name = lookup_name) FROM stores
    UNION ALL SELECT *, 'store_master',
        (SELECT count(*) FROM store_master_dedup WHERE upper(outlet_name) = upper(lookup_name))
    FROM stores
    UNION ALL SELECT *, 'item_category',
        (SELECT count(*) FROM item_category WHERE item_name = lookup_name) FROM items
    UNION ALL SELECT *, 'item_freezer_volume',
        (SELECT count(*) FROM item_freezer_volume WHERE item_name = lookup_name) FROM items
)
SELECT master_name, lookup_name,
    if(match_count = 0, 'missing', 'repeated') AS problem,
    match_count, position_rows
FROM counted
WHERE match_count > 1 OR (match_count = 0 AND master_name <> 'item_freezer_volume')
