-- What erasing the opted-out TVs does to each table's rows, per load date.
WITH barred AS (
    SELECT nullif(device_key, '') AS device_key, nullif(ad_id, '') AS ad_id,
           nullif(audience_id, '') AS audience_id
    FROM identity_map
    WHERE lower(device_id) IN (
        SELECT lower(device_id) FROM identity_map
        WHERE ad_id = '00000000-0000-0000-0000-000000000000'
    )
), by_device AS (
    SELECT 'hardware_event' AS table_name, partition_ts, device_key FROM hardware_event
    UNION ALL SELECT 'app_open', partition_ts, device_key FROM app_open
    UNION ALL SELECT 'app_session', partition_ts, device_key FROM app_session
), named AS (
    SELECT event_id FROM ad_delivery, unnest(audience_ids) AS ids(id)
    WHERE id IN (SELECT audience_id FROM barred)
    UNION
    SELECT event_id FROM ad_delivery, unnest(string_split(ad_ids_csv, ',')) AS ids(id)
    WHERE lower(trim(id, ' ')) IN (SELECT lower(trim(ad_id, ' ')) FROM barred)
), judged(table_name, loaded, id, goes, loses_ids) AS (
    SELECT *, (device_key IN (SELECT device_key FROM barred)) IS TRUE, false FROM by_device
    UNION ALL
    SELECT 'identity_map', linked_at, device_key,
           (device_key IN (SELECT device_key FROM barred) OR ad_id IN (SELECT ad_id FROM barred)
            OR audience_id IN (SELECT audience_id FROM barred)) IS TRUE, false
    FROM identity_map
    UNION ALL
    SELECT 'ad_delivery', partition_ts, audience_ids[1], false, event_id IN (FROM named)
    FROM ad_delivery
)
SELECT table_name, loaded::DATE AS load_date, count(*) AS rows_read,
       count(*) FILTER (goes) AS removed, count(*) FILTER (loses_ids) AS masked,
       count(*) FILTER (NOT goes) AS written,
       count(DISTINCT id) FILTER (NOT goes AND NOT loses_ids) AS ids_left
FROM judged
GROUP BY ALL
