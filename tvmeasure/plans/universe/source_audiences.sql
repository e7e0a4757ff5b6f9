-- The ids that each source gives under the current and under the legacy rule.
-- uses: source_sightings, canonical_identity
WITH seen AS (
    SELECT 'current' AS rule, source, country, partition_ts, audience_id FROM source_sightings
    UNION ALL
    SELECT 'legacy', 'hardware', partition_country, partition_ts, audience_id
    FROM hardware_event LEFT JOIN canonical_identity USING (device_key)
    UNION ALL
    SELECT 'legacy', 'delivery', device_country, partition_ts, coalesce(viewer, audience_id)
    FROM impression_events LEFT JOIN canonical_identity ON ad_id = string_split(ad_ids_csv, ',')[1]
    WHERE exchange_id = 6 OR seller_id = '86'
    UNION ALL
    SELECT 'legacy', 'app_open', partition_country, partition_ts, audience_id
    FROM app_open LEFT JOIN identity_map USING (device_key)
)
SELECT DISTINCT rule, source, audience_id
FROM seen
WHERE country = 'US' AND partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
