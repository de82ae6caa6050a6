WITH results AS (
    SELECT batch_id, logged_at, unnest(json_extract(if(json_valid(document), document, NULL), '$.results[*]')) AS result
    FROM (SELECT DISTINCT * FROM run_results)
)
SELECT if(json_type(result, '$.unique_id') = 'VARCHAR', result ->> '$.unique_id', NULL) AS unique_id,
       coalesce(string_split(unique_id, '.')[3], 'unknown') AS model_name,
       if(json_type(result, '$.status') = 'VARCHAR', result ->> '$.status', NULL) AS status,
       if(json_type(result, '$.execution_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), result ->> '$.execution_time', NULL)
           ::DOUBLE AS execution_time,
       logged_at AS execution_date,
       batch_id
FROM results
UNION ALL BY NAME
SELECT * FROM run_log
