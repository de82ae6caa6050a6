-- Each model or test of each run, with the worst of its statuses as a class from 1 (failed) to 5 (other).
SELECT batch_id,
       model_name,
       max(execution_date) AS last_logged,
       min(coalesce(MAP {'error': 1, 'fail': 1, 'warn': 2, 'success': 3, 'pass': 3, 'skipped': 4}[status], 5)) AS class
FROM run_log
GROUP BY batch_id, model_name
