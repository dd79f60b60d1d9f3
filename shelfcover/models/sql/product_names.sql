-- The name that each spelling of an item shares with the others.
SELECT item_name,
    upper(trim(regexp_replace(item_name, '["''[:space:]]+', ' ', 'g'), ' ')) AS product_name
FROM (SELECT item_name FROM raw_positions UNION SELECT item_name FROM item_category)
