-- The combinations with any event between a deal's first start and last end.
-- uses: deal_campaigns
WITH bounds AS (
    SELECT deal_id, min(campaign_start) AS deal_start, max(campaign_end) AS deal_end
    FROM deal_campaigns
    GROUP BY deal_id
)
SELECT DISTINCT deal_id, sales_order_id, campaign_id, flight_id, creative_id
FROM deal_campaigns JOIN bounds USING (deal_id) JOIN ad_delivery USING (campaign_id)
WHERE partition_ts BETWEEN deal_start AND deal_end
