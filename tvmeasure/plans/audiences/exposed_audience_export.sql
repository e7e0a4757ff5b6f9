-- The measurable ids that each deal reached, with their exposure.
-- uses: deal_impressions
SELECT deal_id, audience_id, count(*) AS impressions, count(DISTINCT campaign_id) AS campaigns,
       min(event_ts) AS first_exposure, max(event_ts) AS last_exposure
FROM deal_impressions
GROUP BY ALL
