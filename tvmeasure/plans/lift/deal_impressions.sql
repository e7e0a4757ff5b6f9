-- Each deal's impressions in the report's window and country on the TVs of its universe.
-- uses: universe_current
SELECT deal_id, audience_id, campaign_id, flight_id, creative_id, event_id, event_ts
FROM deal_campaign_ids
JOIN impression_events USING (campaign_id)
JOIN lookback_qualifier q USING (deal_id)
JOIN universe_current u ON u.qualifier = q.qualifier AND u.audience_id = viewer
WHERE device_country = 'US' AND partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
