-- Every campaign and rate of a deal with each of its flights and delivered creatives.
-- uses: deal_orders, deal_flights, delivered_creatives
SELECT DISTINCT deal_id, crm_campaign_id, sales_order_id, d.sales_order_name,
       order_start_date, order_end_date,
       c.campaign_id, campaign_name, rate_type, net_unit_cost, campaign_start, campaign_end,
       flight_id, flight_name, flight_start, flight_end, creative_id, creative_name
FROM resolve_deals d
JOIN deal_orders USING (deal_id, sales_order_id)
JOIN deal_campaigns c USING (deal_id, sales_order_id)
JOIN deal_flights USING (deal_id)
JOIN delivered_creatives USING (deal_id)
WHERE version = 'earliest'
