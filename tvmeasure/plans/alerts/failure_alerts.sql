-- Each run's status and, if it failed, its alert texts and payload.
-- uses: run_failures
SELECT run_id, task_name, run_date,
       coalesce('FAILED WITH ERROR(' || error_code || ', ' || error || ')', 'SUCCESS') AS status,
       'Task Monitor' AS process_name,
       'Procedure ' || task_name || ' failed. (Error Code: ' || error_code || ', Error message: '
           || error || ')' AS short_message,
       message,
       CASE WHEN message IS NOT NULL
            THEN json_object('date', run_date, 'message', message, 'process_name', process_name)
       END::VARCHAR AS payload
FROM run_failures
