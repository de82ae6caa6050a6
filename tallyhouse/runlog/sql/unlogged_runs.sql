WITH runs AS (SELECT DISTINCT *, if(json_valid(document), document, NULL) AS parsed FROM run_results)
SELECT batch_id,
       logged_at,
       CASE WHEN document IS NULL THEN 'missing'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
            ELSE 'no_results'
       END AS problem
FROM runs
WHERE coalesce(json_array_length(parsed, '$.results'), 0) = 0
