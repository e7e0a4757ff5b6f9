-- Per product and week of first use, the users active in each later week.
-- uses: long_sessions
WITH weeks AS (
    SELECT DISTINCT product_name, audience_id, date_trunc('week', use_time)::DATE AS week
    FROM long_sessions
    WHERE audience_id IS NOT NULL
), members AS (
    SELECT product_name, audience_id, min(week) AS cohort_week FROM weeks GROUP BY ALL
), cohorts AS (
    SELECT product_name, cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT product_name, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM weeks
JOIN members USING (product_name, audience_id)
JOIN cohorts USING (product_name, cohort_week)
GROUP BY 1, 2, 3, 4
