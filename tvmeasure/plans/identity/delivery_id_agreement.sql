-- Per seller, how the direct and the looked-up id of its impressions compare.
-- uses: impression_events, canonical_identity
SELECT seller_id,
       count(*) AS impressions,
       count(*) FILTER (viewer = c.audience_id) AS agreeing,
       count(*) FILTER (viewer <> c.audience_id) AS conflicting,
       count(*) FILTER (viewer IS NOT NULL AND c.audience_id IS NULL) AS direct_only,
       count(*) FILTER (viewer IS NULL AND c.audience_id IS NOT NULL) AS fallback_only,
       count(*) FILTER (viewer IS NULL AND c.audience_id IS NULL) AS unidentified
FROM impression_events
LEFT JOIN canonical_identity c ON c.ad_id = string_split(ad_ids_csv, ',')[1]
GROUP BY seller_id
