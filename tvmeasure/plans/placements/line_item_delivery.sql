-- Weekly impressions and reach of each deal's line items.
-- uses: placement_mapping_upsert, impression_events
SELECT deal_id, line_item_name, date_trunc('week', event_ts)::DATE AS week_start,
       count(*) AS impressions, count(DISTINCT viewer) AS reach
FROM placement_mapping_upsert JOIN impression_events USING (campaign_id, flight_id, creative_id)
WHERE (campaign_start IS NULL OR campaign_start <= event_ts)
  AND (campaign_end IS NULL OR event_ts <= campaign_end)
GROUP BY ALL
