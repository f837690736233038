WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, kind, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM texts
), occurrences AS (
    SELECT text_no, kind, id, len(terms) AS n_terms, unnest(terms) AS term FROM split
), corpus AS (
    SELECT count(DISTINCT text_no) AS n_documents, count(*) AS all_terms FROM occurrences WHERE kind = 'document'
), postings AS (
    SELECT text_no, id AS doc_id, n_terms, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM occurrences WHERE kind = 'document'
    GROUP BY text_no, id, n_terms, term
), impacts AS (
    SELECT text_no, doc_id, term,
           floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
           (1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n_terms * n_documents) // all_terms)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT item_id, doc_id, sum(weight * impact)::BIGINT AS score
    FROM impacts JOIN (SELECT id AS item_id, term FROM occurrences WHERE kind = 'item') USING (term)
    GROUP BY item_id, text_no, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
