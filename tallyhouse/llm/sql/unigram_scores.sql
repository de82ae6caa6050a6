-- Each document's log10 probability under the add-one word frequencies of those that are not marked held_out.
-- The empty word stands for the end token.
-- uses: document_words
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lower_words, '')) AS token FROM document_words
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS different FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + different + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
