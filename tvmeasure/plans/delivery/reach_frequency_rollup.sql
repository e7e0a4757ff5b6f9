-- Impressions, reach and frequency at each of the four report levels.
-- uses: deal_campaign_ids, impression_events
SELECT CASE grouping(campaign_id, flight_id, creative_id)
           WHEN 7 THEN 'deal' WHEN 3 THEN 'campaign' WHEN 1 THEN 'flight' ELSE 'creative'
       END AS report_level,
       deal_id, campaign_id, flight_id, creative_id,
       count(*) AS impressions, count(viewer) AS identified, count(DISTINCT viewer) AS reach,
       identified / nullif(reach, 0) AS frequency
FROM deal_campaign_ids JOIN impression_events USING (campaign_id)
GROUP BY deal_id, ROLLUP (campaign_id, flight_id, creative_id)
