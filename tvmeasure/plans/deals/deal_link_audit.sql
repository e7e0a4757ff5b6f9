-- Each deal's first broken link.
-- uses: deal_orders, deal_flights, delivered_creatives
SELECT deal_id, sales_order_id,
       CASE WHEN deal_id NOT IN (SELECT deal_id FROM deal_orders) THEN 'no_order'
            WHEN deal_id NOT IN (SELECT deal_id FROM deal_campaigns) THEN 'no_campaign'
            WHEN deal_id NOT IN (SELECT deal_id FROM deal_campaign_ids) THEN 'order_keys_differ'
            WHEN deal_id NOT IN (SELECT deal_id FROM deal_flights) THEN 'no_flight'
            WHEN NOT EXISTS (
                SELECT 1 FROM delivered_placements p
                WHERE p.deal_id = d.deal_id AND p.sales_order_id = d.sales_order_id
            ) THEN 'no_delivery'
            WHEN deal_id NOT IN (SELECT deal_id FROM delivered_creatives) THEN 'no_creative'
            ELSE 'ok' END AS finding,
       (SELECT count(DISTINCT campaign_id)
        FROM deal_campaigns c ANTI JOIN deal_campaign_ids USING (deal_id, campaign_id)
        WHERE c.deal_id = d.deal_id) AS lost_campaigns
FROM resolve_deals d
