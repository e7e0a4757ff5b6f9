-- The part of each plausible session that falls on each date.
SELECT DISTINCT device_key, app_id, day,
       greatest(start_ts, day::TIMESTAMP) AS begins, least(end_ts, (day + 1)::TIMESTAMP) AS ends
FROM (SELECT *, unnest([start_ts::DATE, end_ts::DATE]) AS day FROM app_session)
WHERE device_key IS NOT NULL AND end_ts <= start_ts + INTERVAL 24 HOUR AND begins < ends
