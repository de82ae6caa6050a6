-- uses: timed_successes
WITH monthly AS (
    SELECT model_name,
           date_trunc('month', execution_date AT TIME ZONE 'UTC')::DATE AS month,
           count(*) AS runs,
           avg(execution_time) AS avg_seconds,
           min(execution_time) AS min_seconds,
           max(execution_time) AS max_seconds,
           list(execution_time ORDER BY execution_time)[(95 * count(*) + 99) // 100] AS p95_seconds
    FROM timed_successes
    GROUP BY ALL
)
SELECT m.*, m.avg_seconds / nullif(previous.avg_seconds, 0) AS avg_ratio
FROM monthly AS m
LEFT JOIN monthly AS previous ON previous.model_name = m.model_name AND previous.month = m.month - INTERVAL 1 MONTH
