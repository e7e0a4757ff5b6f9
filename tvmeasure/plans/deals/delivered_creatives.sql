-- The known creatives that ran under each deal's own order.
-- uses: delivered_placements
SELECT DISTINCT deal_id, creative_id, object_name AS creative_name
FROM resolve_deals
JOIN delivered_placements USING (deal_id, sales_order_id)
JOIN ad_object ON object_id = creative_id AND object_kind = 'creative'
