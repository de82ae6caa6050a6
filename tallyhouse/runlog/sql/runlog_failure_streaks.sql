WITH attempts AS (
    SELECT model_name, batch_id, min(execution_date) AS tried_at, bool_or(status IN ('error', 'fail')) AS failed
    FROM run_log
    WHERE status IN ('error', 'fail', 'success', 'pass', 'warn')
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_turn AS good_so_far, lead(tried_at) OVER in_turn AS next_at
    FROM attempts
    WINDOW in_turn AS (PARTITION BY model_name ORDER BY tried_at, batch_id)
)
SELECT model_name,
       first(batch_id ORDER BY tried_at, batch_id) AS first_batch_id,
       min(tried_at) AS started_at,
       max(tried_at) AS last_failed_at,
       count(*) AS failed_runs,
       last(next_at ORDER BY tried_at, batch_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 3.6e9 AS hours_to_recover
FROM numbered
WHERE failed
GROUP BY model_name, good_so_far
