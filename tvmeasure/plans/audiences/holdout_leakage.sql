-- Per campaign, its delivery to the universe in the window and the part that was held out.
-- uses: holdout_sample
SELECT campaign_id, count(*) AS impressions, count(DISTINCT viewer) AS reach,
       count(*) FILTER (arm = 'holdout') AS holdout_impressions,
       count(DISTINCT viewer) FILTER (arm = 'holdout') AS holdout_reach,
       holdout_reach / reach AS holdout_share
FROM impression_events JOIN holdout_sample ON audience_id = viewer
WHERE campaign_id IS NOT NULL AND partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
GROUP BY campaign_id
