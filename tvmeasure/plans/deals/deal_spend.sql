-- Each deal's campaigns priced at the rate of their first line item.
-- uses: deal_campaign_ids, impression_events
WITH rates AS (
    SELECT deal_id, campaign_id, rate_type, net_unit_cost
    FROM deal_campaign_ids
    JOIN resolve_deals USING (deal_id)
    JOIN deal_campaigns USING (deal_id, campaign_id, sales_order_id)
    QUALIFY row_number() OVER (
        PARTITION BY deal_id, campaign_id
        ORDER BY line_item_id NULLS LAST, net_unit_cost NULLS LAST, rate_type NULLS LAST
    ) = 1
), delivered AS (
    SELECT rates.*, count(event_id) AS impressions, count(DISTINCT viewer) AS reach
    FROM rates LEFT JOIN impression_events USING (campaign_id)
    GROUP BY ALL
)
SELECT *,
       CASE upper(rate_type)
           WHEN 'CPM' THEN net_unit_cost::DECIMAL(38, 4) * impressions * 0.001
           WHEN 'FLAT' THEN net_unit_cost
       END::DECIMAL(38, 7) AS spend,
       spend::DOUBLE / nullif(reach, 0) AS cost_per_viewer
FROM delivered
