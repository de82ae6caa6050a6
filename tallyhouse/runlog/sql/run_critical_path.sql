-- Spells out every chain of the lineage and weighs it in every run.
-- uses: model_descendants
WITH RECURSIVE weights AS (
    SELECT batch_id, model_name, max(if(isfinite(execution_time) AND execution_time > 0, execution_time, 0)) AS seconds
    FROM run_log
    WHERE starts_with(unique_id, 'model.')
    GROUP BY ALL
),
edges AS (
    SELECT DISTINCT * FROM model_refs ANTI JOIN model_descendants ON ancestor = model_name AND descendant = parent_name
),
chains (names) AS (
    SELECT DISTINCT [model_name] FROM weights
    UNION ALL
    SELECT list_append(names, model_name) FROM chains JOIN edges ON parent_name = names[-1]
),
weighed AS (
    SELECT batch_id, sum(seconds) AS chain_seconds
    FROM (SELECT names, unnest(names) AS model_name FROM chains) JOIN weights USING (model_name)
    GROUP BY batch_id, names
)
SELECT *, total_seconds / nullif(critical_seconds, 0) AS max_speedup
FROM (SELECT batch_id, count(*) AS models, sum(seconds) AS total_seconds FROM weights GROUP BY ALL)
JOIN (SELECT batch_id, max(chain_seconds) AS critical_seconds FROM weighed GROUP BY ALL) USING (batch_id)
