-- Per deal, impressions and reach by weekday and hour in its order's time zone.
-- uses: deal_orders, deal_campaign_ids, impression_events
WITH zones AS (
    SELECT deal_id, coalesce(name, 'UTC') AS time_zone
    FROM deal_orders
    LEFT JOIN (
        SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%'
    ) ON name = deal_orders.time_zone
    WHERE version = 'earliest'
), local_times AS (
    SELECT deal_id, time_zone, viewer, timezone(time_zone, timezone('UTC', event_ts)) AS local_ts
    FROM zones JOIN deal_campaign_ids USING (deal_id) JOIN impression_events USING (campaign_id)
)
SELECT deal_id, time_zone,
       isodow(local_ts)::INT AS local_weekday, hour(local_ts)::INT AS local_hour,
       count(*) AS impressions, count(DISTINCT viewer) AS reach
FROM local_times
GROUP BY ALL
