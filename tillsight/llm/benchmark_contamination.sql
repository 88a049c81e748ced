WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS following_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WHERE doc_id IS NOT NULL
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), beginnings AS (
    SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS length FROM document_windows
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM beginnings
    JOIN item_windows ON passage = following_words[:length]
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS words_hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts
LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
