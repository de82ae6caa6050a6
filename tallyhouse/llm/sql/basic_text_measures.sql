-- The measures of the quality rules that need no model.
-- uses: document_words
WITH runs AS (
    SELECT doc_id, place, word, lead(word) OVER in_text AS second, lead(word, 2) OVER in_text AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM runs WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated)
    GROUP BY doc_id
),
lined AS (
    SELECT *, list_filter(string_split(coalesce(text, ''), chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM document_words
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
