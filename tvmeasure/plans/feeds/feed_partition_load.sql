-- Per feed, load date and country, the rows read, repeated, quarantined and written.
WITH distinct_rows AS (
    SELECT 'ad_delivery' AS feed, partition_ts, device_country AS given_country, copies,
           event_kind IS NULL OR campaign_id IS NULL AS unusable
    FROM (SELECT *, count(*) AS copies FROM ad_delivery GROUP BY ALL)
    UNION ALL
    SELECT 'hardware_event', partition_ts, partition_country, copies, device_key IS NULL
    FROM (SELECT *, count(*) AS copies FROM hardware_event GROUP BY ALL)
    UNION ALL
    SELECT 'app_open', partition_ts, partition_country, copies, device_key IS NULL
    FROM (SELECT *, count(*) AS copies FROM app_open GROUP BY ALL)
    UNION ALL
    SELECT 'app_session', partition_ts, partition_country, copies,
           device_key IS NULL OR (start_ts <= end_ts) IS NOT TRUE
    FROM (SELECT *, count(*) AS copies FROM app_session GROUP BY ALL)
)
SELECT feed, partition_ts::DATE AS load_date,
       if(regexp_full_match(given_country, '[A-Z]{2}'), given_country, 'unknown') AS country,
       sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (unusable) AS quarantined, count(*) FILTER (NOT unusable) AS written
FROM distinct_rows
GROUP BY ALL
