WITH failures AS (
    SELECT *, epoch_us(execution_date) - lag(epoch_us(execution_date)) OVER (
        PARTITION BY model_name ORDER BY execution_date
    ) AS quiet_micros
    FROM run_log
    WHERE status IN ('error', 'fail')
),
numbered AS (
    SELECT *, count(*) FILTER (quiet_micros >= 36 * 3600000000) OVER (
        PARTITION BY model_name ORDER BY execution_date
    ) AS incident
    FROM failures
)
SELECT model_name, min(execution_date) AS first_failed_at, max(execution_date) AS last_failed_at,
       count(DISTINCT batch_id) AS failed_runs
FROM numbered
GROUP BY model_name, incident
