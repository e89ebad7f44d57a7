WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts),
windows AS (
    SELECT document, place, word,
        CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT document, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT document, place, word, bool_or(repeated) OVER (PARTITION BY document ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (document)
GROUP BY document, doc_id
