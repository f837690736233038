WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS filter_name,
           string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) places(step)
    WHERE len(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
           list_distinct([
               CASE WHEN len(words) < 100 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content) THEN 'C' END,
               CASE WHEN regexp_matches(content, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY content) THEN 'E' END]) AS failed
    FROM texts
), outcomes AS (
    SELECT *, list_contains(failed, filter_name) AS fails, list_has_any(failed, earlier) AS is_gone FROM judged, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
       count(*) FILTER (fails AND NOT is_gone) AS removed,
       count(*) FILTER (fails AND is_gone) AS redundant,
       count(*) FILTER (failed = [filter_name]) AS unique_fails,
       count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
       count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley,
       filter_name
FROM outcomes
GROUP BY part, filter_order, step, filter_name
