-- Per campaign and hour, the timely impressions, dropped events and viewers.
SELECT campaign_id, date_trunc('hour', event_ts) AS hour_start,
       count(DISTINCT event_id) FILTER (dropped IS NOT TRUE) AS impressions,
       count(DISTINCT event_id) FILTER (dropped) AS dropped_events,
       count(DISTINCT audience_ids[1]) FILTER (dropped IS NOT TRUE) AS reach
FROM ad_delivery
WHERE event_kind = 1 AND campaign_id IS NOT NULL AND partition_ts <= event_ts + INTERVAL 48 HOUR
GROUP BY ALL
