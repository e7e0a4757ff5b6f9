-- What a rehearsal posts for each failed run, and the answer that it gets.
-- uses: failure_alerts
SELECT run_id, 'application/json' AS content_type, run_date::VARCHAR AS alert_date, process_name,
       message, if(run_id % 10 = 0, '500', '200') AS status_code
FROM failure_alerts
WHERE status <> 'SUCCESS'
