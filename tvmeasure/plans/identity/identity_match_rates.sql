-- Per feed, country and day, the devices that each identity map resolves.
-- uses: canonical_identity
WITH feed_keys AS (
    SELECT 'hardware_event' AS feed, partition_country, partition_ts, device_key FROM hardware_event
    UNION ALL SELECT 'app_open', partition_country, partition_ts, device_key FROM app_open
    UNION ALL SELECT 'app_session', partition_country, partition_ts, device_key FROM app_session
), flagged AS (
    SELECT *,
           device_key IN (SELECT device_key FROM identity_map WHERE audience_id IS NOT NULL)
               AS in_raw,
           device_key IN (SELECT device_key FROM canonical_identity WHERE audience_id IS NOT NULL)
               AS in_canonical
    FROM feed_keys
)
SELECT feed, partition_country AS country, partition_ts::DATE AS load_date,
       count(*) AS feed_rows,
       count(*) FILTER (device_key IS NULL) AS null_key_rows,
       count(DISTINCT device_key) AS devices,
       count(DISTINCT device_key) FILTER (in_raw) AS raw_matched,
       count(DISTINCT device_key) FILTER (in_canonical) AS canonical_matched,
       raw_matched / nullif(devices, 0) AS raw_rate,
       canonical_matched / nullif(devices, 0) AS canonical_rate
FROM flagged
GROUP BY 1, 2, 3
