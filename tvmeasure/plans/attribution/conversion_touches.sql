-- Each conversion with each of its touches, or with nulls if it has none.
-- uses: qualified_sessions, window_universe
SELECT audience_id, use_time, event_id, event_ts, campaign_id, creative_id
FROM (
    SELECT DISTINCT audience_id, use_time
    FROM qualified_sessions JOIN window_universe USING (audience_id)
    WHERE product_name = 'VideoApp'
)
LEFT JOIN impression_events
       ON viewer = audience_id AND campaign_id IS NOT NULL
      AND event_ts BETWEEN use_time - INTERVAL 168 HOUR AND use_time
