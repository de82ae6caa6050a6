-- uses: timed_successes
SELECT model_name, batch_id, execution_date, execution_time,
       count(*) OVER history AS earlier_runs,
       avg(execution_time) OVER history AS mean_seconds,
       stddev_pop(execution_time) OVER history AS stddev_seconds
FROM timed_successes
WINDOW history AS (
    PARTITION BY model_name ORDER BY epoch_us(execution_date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY earlier_runs >= 5 AND execution_time - (mean_seconds + 3 * stddev_seconds) > 1e-6
