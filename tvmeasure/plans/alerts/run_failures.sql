-- Per run, its opening step, its first failure and the alert text.
WITH steps AS (SELECT DISTINCT * FROM run_event),
runs AS (
    SELECT run_id, arg_min(task_name, step) AS task_name,
           arg_min(logged_at, step)::DATE AS run_date,
           min(step) FILTER (error_code IS NOT NULL) AS failed_step
    FROM steps
    GROUP BY run_id
), trails AS (
    SELECT run_id, string_agg(message, ' => ' ORDER BY step) AS trail
    FROM runs JOIN steps USING (run_id)
    WHERE step < failed_step
    GROUP BY run_id
)
SELECT runs.*, error_code, coalesce(error_message, '') AS error,
       'Task "' || runs.task_name || '" failed. Error: (' || error_code || ', ' || error
           || ') || LOG: (' || coalesce(trail, '') || ')' AS message
FROM runs
LEFT JOIN trails USING (run_id)
LEFT JOIN steps ON steps.run_id = runs.run_id AND step = failed_step
