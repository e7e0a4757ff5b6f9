-- Per campaign and event date, the impressions loaded on time and later.
-- uses: impression_events
SELECT campaign_id, event_ts::DATE AS event_date,
       count(*) FILTER (partition_ts::DATE <= event_ts::DATE) AS first_reported,
       count(*) FILTER (partition_ts::DATE > event_ts::DATE) AS late_impressions,
       count(*) AS impressions,
       count(DISTINCT partition_ts::DATE) FILTER (partition_ts::DATE > event_ts::DATE)
           AS restatements,
       max(partition_ts::DATE) AS last_load_date
FROM impression_events
GROUP BY 1, 2
