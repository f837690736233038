WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT row_number() OVER () AS text_no, kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS (
    SELECT text_no, kind, id, place,
           list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT text_no, kind, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), windows AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS item_id, run FROM runs WHERE kind = 'item' AND (len(run) = 13 OR place = 1)
), beginnings AS (
    SELECT text_no, place, n, run[1:n] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS n FROM windows) ON n <= len(run)
    WHERE kind = 'document'
), hits AS (
    SELECT text_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT text_no, item_id, unnest(range(place, place + n)) AS place FROM beginnings JOIN windows USING (run))
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (text_no)
WHERE kind = 'document'
