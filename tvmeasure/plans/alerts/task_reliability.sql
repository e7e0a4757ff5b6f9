-- Per task, its runs and failures, its commonest error and its latest run of either kind.
-- uses: run_failures
WITH runs AS (
    SELECT task_name, error_code, began, count(*) OVER (PARTITION BY task_name, error_code) AS alike
    FROM run_failures
    JOIN (SELECT run_id, arg_min(logged_at, step) AS began FROM run_event GROUP BY 1) USING (run_id)
)
SELECT task_name, count(*) AS runs, count(error_code) AS failures,
       first(error_code ORDER BY alike DESC, error_code) FILTER (error_code IS NOT NULL)
           AS commonest_error,
       max(began) FILTER (error_code IS NOT NULL) AS last_failure,
       max(began) FILTER (error_code IS NULL) AS last_success,
       count(error_code) / count(*) AS failure_rate
FROM runs
GROUP BY task_name
