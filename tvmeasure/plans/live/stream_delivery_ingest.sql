-- Every ad event once, with its route.
SELECT DISTINCT event_id, event_ts, partition_ts::DATE AS load_date, event_kind, campaign_id,
       audience_ids[1] AS audience_id,
       if(partition_ts > event_ts + INTERVAL 48 HOUR, 'late', 'main') AS route
FROM ad_delivery
