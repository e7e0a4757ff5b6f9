-- Each device's timely launches, grouped into visits by gaps of over 30 minutes.
WITH launches AS (
    SELECT DISTINCT device_key, app_id, event_ts
    FROM app_open
    WHERE device_key IS NOT NULL AND partition_ts <= event_ts + INTERVAL 48 HOUR
), gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY device_key ORDER BY event_ts)
                  + INTERVAL 30 MINUTE AS after_gap
    FROM launches
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY device_key ORDER BY event_ts) AS visit
    FROM gaps
)
SELECT device_key, min(event_ts) AS visit_start, max(event_ts) AS last_launch,
       count(*) AS launches, count(DISTINCT app_id) AS apps
FROM numbered
GROUP BY device_key, visit
