-- Each combination that was mapped, delivered or both.
-- uses: placement_mapping_upsert, delivered_placements
WITH delivered AS (
    SELECT DISTINCT deal_id, campaign_id, flight_id, creative_id, true AS ran
    FROM delivered_placements
    WHERE flight_id IS NOT NULL AND creative_id IS NOT NULL
)
SELECT deal_id, campaign_id, flight_id, creative_id,
       CASE WHEN upload_id IS NULL THEN 'delivered_only' WHEN ran THEN 'both' ELSE 'mapped_only' END
           AS status,
       line_item_name
FROM placement_mapping_upsert
FULL JOIN delivered USING (deal_id, campaign_id, flight_id, creative_id)
