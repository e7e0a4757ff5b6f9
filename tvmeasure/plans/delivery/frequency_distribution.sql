-- Per campaign and frequency, the viewers with exactly and with at least that many impressions.
-- uses: impression_events
WITH per_viewer AS (
    SELECT campaign_id, count(*) AS times
    FROM impression_events
    WHERE viewer IS NOT NULL
    GROUP BY campaign_id, viewer
)
SELECT campaign_id, frequency,
       count(*) FILTER (times = frequency) AS viewers,
       count(*) FILTER (times >= frequency) AS viewers_at_least,
       viewers_at_least / count(*) AS reach_share
FROM (SELECT DISTINCT campaign_id, times AS frequency FROM per_viewer)
JOIN per_viewer USING (campaign_id)
GROUP BY campaign_id, frequency
