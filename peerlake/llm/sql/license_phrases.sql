WITH texts AS (
    SELECT row_number() OVER () AS nth, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
runs AS (
    SELECT nth, unnest(range(len(words))) AS place, unnest(words) AS w1, unnest(words[2:]) AS w2,
           unnest(words[3:]) AS w3
    FROM texts),
places AS (
    SELECT nth, place,
           CASE WHEN w1 = 'cc' AND w2 = 'by' THEN 'cc-by'
                WHEN w1 = 'general' AND w2 = 'public' AND w3 = 'license' THEN 'gpl'
                WHEN w1 = 'all' AND w2 = 'rights' AND w3 = 'reserved' THEN 'reserved'
           END AS label
    FROM runs WHERE label IS NOT NULL)
SELECT any_value(doc_id) AS doc_id, any_value(n_words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT nth, doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (nth)
GROUP BY nth
