-- uses: model_descendants
SELECT f.batch_id,
       f.model_name,
       count(descendant) AS downstream_models,
       count(s.model_name) AS skipped_models,
       coalesce(max(distance), 0) AS max_distance
FROM (SELECT DISTINCT batch_id, model_name FROM run_log WHERE status = 'error') AS f
LEFT JOIN model_descendants ON ancestor = f.model_name AND descendant <> ancestor
LEFT JOIN (SELECT DISTINCT batch_id, model_name FROM run_log WHERE status = 'skipped') AS s
       ON s.batch_id = f.batch_id AND s.model_name = descendant
GROUP BY ALL
