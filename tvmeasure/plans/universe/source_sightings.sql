-- Every sighting of a TV under the current rule, null ids and countries included.
-- uses: impression_events
SELECT 'hardware' AS source, partition_country AS country, partition_ts, audience_id
FROM hardware_event JOIN identity_map USING (device_key)
UNION ALL
SELECT 'delivery', device_country, partition_ts, viewer
FROM impression_events
WHERE exchange_id = 6 OR seller_id = '86'
UNION ALL
SELECT 'app_open', partition_country, partition_ts, audience_id
FROM app_open JOIN identity_map USING (device_key)
