WITH lists AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), tokens AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS w3 FROM lists
), trigrams AS (
    SELECT *, lag(w3, 2) OVER reading AS w1, lag(w3) OVER reading AS w2
    FROM tokens
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), counts_elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY doc_id, w3) AS c1,
           count(w2) OVER (PARTITION BY w2, w3)
               - count(w2) OVER (PARTITION BY doc_id, w2, w3) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3)
               - count(w1) OVER (PARTITION BY doc_id, w1, w2, w3) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, c1,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
                WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER reading
                ELSE pow(0.4, least(place, 3) - 1) * greatest(c1, 0.4) / greatest(c0, 1)
           END AS score
    FROM counts_elsewhere
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       count(score) AS n_words,
       count(*) FILTER (c1 = 0) AS n_unseen,
       coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
