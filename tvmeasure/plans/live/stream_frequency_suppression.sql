-- The viewers with five or more impressions of a campaign.
-- uses: impression_events
SELECT campaign_id, viewer AS audience_id, count(*) AS impressions, min(event_ts) AS first_exposure,
       list(event_ts ORDER BY event_ts)[5] AS capped_at
FROM impression_events
WHERE campaign_id IS NOT NULL AND viewer IS NOT NULL
GROUP BY campaign_id, viewer
HAVING count(*) >= 5
