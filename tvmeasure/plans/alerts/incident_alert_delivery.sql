-- Each unbroken series of a task's failed runs, with what a rehearsal posts for it.
-- uses: failure_alerts
WITH runs AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER in_order AS successes,
           lead(began) OVER in_order AS next_began
    FROM failure_alerts
    JOIN (SELECT run_id, arg_min(logged_at, step) AS began FROM run_event GROUP BY 1) USING (run_id)
    WINDOW in_order AS (PARTITION BY task_name ORDER BY began, run_id)
), incidents AS (
    SELECT first(run_id ORDER BY began, run_id) AS run_id, task_name, min(began) AS opened_at,
           count(*) AS failed_runs, last(next_began ORDER BY began, run_id) AS recovered_at
    FROM runs
    WHERE status <> 'SUCCESS'
    GROUP BY task_name, successes
)
SELECT incidents.*, run_date::VARCHAR AS alert_date, 'Report Watch' AS process_name,
       short_message AS message, if(run_id % 10 = 0, '500', '200') AS status_code
FROM incidents JOIN failure_alerts USING (run_id)
