-- The flights of each deal's campaigns.
-- uses: deal_campaign_ids
SELECT deal_id, campaign_id, object_id AS flight_id, object_name AS flight_name,
       start_ts AS flight_start, end_ts AS flight_end
FROM deal_campaign_ids JOIN ad_object USING (campaign_id)
WHERE object_kind = 'flight'
