-- One alert per failed run.
-- uses: run_failures
SELECT run_id, task_name, failed_step, error_code, message
FROM run_failures
WHERE failed_step IS NOT NULL
