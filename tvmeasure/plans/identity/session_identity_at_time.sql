-- Each session with its device's last link up to its start, and its last link of all.
WITH sessions AS (
    SELECT device_key, app_id, start_ts, max(end_ts) AS end_ts
    FROM app_session
    WHERE device_key IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY ALL
), links AS (SELECT device_key, linked_at, audience_id FROM identity_map WHERE audience_id IS NOT NULL)
SELECT device_key, app_id, start_ts, end_ts,
       last(audience_id ORDER BY linked_at, audience_id) FILTER (linked_at <= start_ts)
           AS audience_id,
       max(linked_at) FILTER (linked_at <= start_ts) AS linked_at,
       last(audience_id ORDER BY linked_at, audience_id) AS current_audience_id
FROM sessions LEFT JOIN links USING (device_key)
GROUP BY device_key, app_id, start_ts, end_ts
