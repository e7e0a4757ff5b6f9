-- Per campaign and day, that day's and all earlier days' impressions and viewers.
-- uses: impression_events
SELECT campaign_id, event_date,
       count(*) FILTER (event_ts::DATE = event_date) AS impressions,
       count(DISTINCT viewer) FILTER (event_ts::DATE = event_date) AS daily_reach,
       count(DISTINCT viewer) - count(DISTINCT viewer) FILTER (event_ts::DATE < event_date)
           AS new_reach,
       count(*) AS cumulative_impressions,
       count(DISTINCT viewer) AS cumulative_reach
FROM (SELECT DISTINCT campaign_id, event_ts::DATE AS event_date FROM impression_events)
JOIN impression_events USING (campaign_id)
WHERE event_ts::DATE <= event_date
GROUP BY campaign_id, event_date
