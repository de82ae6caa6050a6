-- Documents that share at least 80% of their five-word shingles, grouped by the smallest id that such links reach.
-- uses: document_words
WITH RECURSIVE placed AS (
    SELECT doc_id, len(lower_words) AS n_words, unnest(lower_words) AS word,
           generate_subscripts(lower_words, 1) AS place
    FROM document_words
),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM placed
),
shingles AS (SELECT DISTINCT doc_id, shingle FROM runs WHERE place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON member = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(member) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
