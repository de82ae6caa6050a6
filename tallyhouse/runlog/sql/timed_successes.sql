SELECT * FROM run_log WHERE status = 'success' AND isfinite(execution_time)
