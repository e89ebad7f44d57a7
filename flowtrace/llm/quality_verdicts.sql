WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS text_lines,
        nullif(regexp_extract(lower(trim(source)),
            '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS host
    FROM documents),
placed AS (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts),
windows AS (
    SELECT document, place, CASE WHEN place + 7 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
counted AS (SELECT document, place, count(passage) OVER (PARTITION BY document, passage) > 1 AS repeated FROM windows),
covered AS (
    SELECT document FROM counted QUALIFY bool_or(repeated) OVER (PARTITION BY document ORDER BY place ROWS 7 PRECEDING)),
measured AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(text_lines) - len(list_distinct(text_lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 50 * len(text_lines) AS rules_failed
    FROM texts LEFT JOIN (SELECT document, count(*) AS repeats FROM covered GROUP BY document) USING (document)),
hosts AS (
    SELECT host, count(*) AS size, count(*) FILTER (rules_failed) AS failures FROM measured WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT mean, (spread / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
        CASE WHEN spread IS NULL OR mean IN (0, 1) OR noise = 1 THEN 2 WHEN correlation <= 0 THEN 1000
            ELSE least(greatest(1 / correlation - 1, 2), 1000) END AS weight
    FROM (SELECT avg(failures / size) AS mean, var_samp(failures / size) AS spread, avg(1 / size) AS noise FROM hosts)),
rates AS (SELECT host, (failures + mean * weight) / (size + weight) AS rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT rules_failed AND (rate > 0.5) IS NOT TRUE AS kept, rules_failed, host, rate AS host_failure_rate,
    (rate > 0.5) IS TRUE AS host_rejected
FROM measured LEFT JOIN rates USING (host)
