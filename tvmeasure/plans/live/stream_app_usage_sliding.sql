-- Per product, the long sessions that ended in each 24-hour period.
-- uses: long_sessions
SELECT product_name, time_bucket(INTERVAL 6 HOUR, end_ts) - to_hours(hours_back) AS period_start,
       count(*) AS sessions, sum(session_minutes)::BIGINT AS total_minutes
FROM (
    SELECT DISTINCT product_name, device_key, app_id, use_time, end_ts, session_minutes,
           unnest([0, 6, 12, 18]) AS hours_back
    FROM long_sessions
    WHERE device_key IS NOT NULL
)
GROUP BY ALL
