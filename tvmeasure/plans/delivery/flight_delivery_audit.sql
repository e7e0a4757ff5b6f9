-- Per flight, its status and its impressions outside its dates or its campaign.
-- uses: impression_events
SELECT coalesce(f.object_id, i.flight_id) AS flight_id,
       CASE WHEN count(f.object_id) = 0 THEN 'unknown'
            WHEN count(event_id) = 0 THEN 'idle' ELSE 'delivered' END AS status,
       count(event_id) AS impressions,
       count(*) FILTER (event_ts < start_ts) AS before_start,
       count(*) FILTER (event_ts > end_ts) AS after_end,
       count(*) FILTER (i.campaign_id <> f.campaign_id) AS wrong_campaign
FROM (SELECT * FROM ad_object WHERE object_kind = 'flight') f
FULL JOIN (SELECT * FROM impression_events WHERE flight_id IS NOT NULL) i
       ON i.flight_id = f.object_id
GROUP BY 1
