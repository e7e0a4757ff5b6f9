-- The metadata rows whose campaign, flight and creative belong and ran together.
-- uses: campaign_metadata
SELECT campaign_metadata.*
FROM campaign_metadata
SEMI JOIN deal_flights USING (deal_id, campaign_id, flight_id)
SEMI JOIN delivered_placements USING (deal_id, sales_order_id, campaign_id, flight_id, creative_id)
