-- The conversions with an impression in the hour before, and the latest such impression.
-- uses: long_sessions, impression_events
SELECT audience_id, use_time, count(*) OVER (PARTITION BY audience_id, use_time) AS impressions,
       event_id, campaign_id
FROM (SELECT DISTINCT audience_id, use_time FROM long_sessions WHERE product_name = 'VideoApp')
JOIN impression_events
  ON viewer = audience_id AND event_ts BETWEEN use_time - INTERVAL 60 MINUTE AND use_time
QUALIFY row_number() OVER (
    PARTITION BY audience_id, use_time ORDER BY event_ts DESC, event_id DESC
) = 1
