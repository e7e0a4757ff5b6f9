-- Per app, the launches with a session of the same TV within two minutes.
WITH tvs AS (
    SELECT device_key, min(lower(device_id)) AS tv
    FROM identity_map
    WHERE device_id IS NOT NULL
    GROUP BY device_key
), judged AS (
    SELECT l.app_id, count(s.start_ts) > 0 AS has_session
    FROM (SELECT * FROM app_open JOIN tvs USING (device_key)) l
    LEFT JOIN (SELECT * FROM app_session JOIN tvs USING (device_key)) s
           ON s.tv = l.tv AND s.app_id = l.app_id
          AND s.start_ts BETWEEN l.event_ts AND l.event_ts + INTERVAL 120 SECOND
    WHERE l.app_id IS NOT NULL AND l.event_ts IS NOT NULL
    GROUP BY l.tv, l.app_id, l.event_ts
)
SELECT app_id, count(*) AS launches, count(*) FILTER (has_session) AS followed,
       followed / launches AS follow_rate
FROM judged
GROUP BY app_id
