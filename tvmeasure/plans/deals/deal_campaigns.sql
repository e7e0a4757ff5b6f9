-- The line items and campaigns that are looked up by each deal's order.
-- uses: resolve_deals
SELECT DISTINCT deal_id, a.sales_order_id, line_item_id, a.campaign_id,
       object_name AS campaign_name, rate_type, net_unit_cost,
       start_ts AS campaign_start, end_ts AS campaign_end
FROM resolve_deals d
JOIN campaign_attr a ON a.external_id = d.sales_order_id
JOIN ad_object o ON o.object_id = a.campaign_id AND o.object_kind = 'campaign'
