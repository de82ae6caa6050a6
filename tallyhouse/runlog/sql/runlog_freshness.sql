WITH runs AS (
    SELECT *, max(execution_date) FILTER (status = 'success') OVER (PARTITION BY model_name) AS last_success
    FROM run_log
    WHERE starts_with(unique_id, 'model.') AND execution_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT model_name,
       max(execution_date) AS last_run,
       last_success,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(last_success)) / 3.6e9 AS age_hours,
       count(DISTINCT batch_id) FILTER ((execution_date <= last_success) IS NOT TRUE) AS runs_since_success,
       (age_hours <= 24) IS NOT TRUE AS is_stale
FROM runs
GROUP BY model_name, last_success
