-- Each unmatched name against every name of its sheet. DuckDB counts edits in bytes, so both
-- names of a pair are first respelt with one byte for each character that occurs in the pair.
-- uses: bronze_full_build
WITH listed AS (
    SELECT 'outlet_category' AS master_name, store_name AS spelling FROM outlet_category
    UNION SELECT 'item_category', item_name FROM item_category
), unmatched AS (
    SELECT 'outlet_category' AS master_name, store_name AS lookup_name FROM bronze_full_build
    UNION SELECT 'item_category', item_name FROM bronze_full_build
    EXCEPT SELECT * FROM listed
), pairs AS (
    SELECT *, list_distinct(string_split(a || b, '')) AS letters
    FROM (SELECT *, upper(trim(lookup_name, ' ')) AS a FROM unmatched)
    JOIN (SELECT *, upper(trim(spelling, ' ')) AS b FROM listed) USING (master_name)
    WHERE abs(length(a) - length(b)) <= 2 AND levenshtein(a, b) <= 8
), near AS (
    SELECT master_name, lookup_name, spelling,
        levenshtein(
            array_to_string([chr(list_position(letters, a[i + 1])) FOR i IN range(length(a))], ''),
            array_to_string([chr(list_position(letters, b[i + 1])) FOR i IN range(length(b))], '')
        ) AS distance
    FROM pairs
    WHERE distance <= 2
)
SELECT master_name, lookup_name,
    first(spelling ORDER BY distance, spelling) AS suggested_name,
    min(distance)::INTEGER AS edit_distance,
    count(spelling) AS candidate_count
FROM unmatched LEFT JOIN near USING (master_name, lookup_name)
WHERE lookup_name <> ''
GROUP BY ALL
