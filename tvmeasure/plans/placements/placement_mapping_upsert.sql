-- The latest good record of each deal, campaign, flight and creative.
-- uses: placement_records
SELECT * EXCLUDE (upload_id, line_no, uploaded_at, fault), upload_id,
       min(uploaded_at) OVER placement AS first_uploaded_at,
       max(uploaded_at) OVER placement AS last_uploaded_at
FROM placement_records
WHERE fault IS NULL AND deal_id IS NOT NULL AND campaign_id IS NOT NULL
  AND flight_id IS NOT NULL AND creative_id IS NOT NULL
WINDOW placement AS (PARTITION BY deal_id, campaign_id, flight_id, creative_id)
QUALIFY row_number() OVER (placement ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1
