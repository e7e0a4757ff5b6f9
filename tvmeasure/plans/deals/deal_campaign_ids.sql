-- The campaigns that are both looked up by and report a deal's known order.
-- uses: deal_campaigns
SELECT DISTINCT deal_id, campaign_id
FROM resolve_deals
JOIN deal_campaigns USING (deal_id, sales_order_id)
JOIN sales_order USING (sales_order_id)
