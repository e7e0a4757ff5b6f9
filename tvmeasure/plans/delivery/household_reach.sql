-- Each deal's impressions and reach by audience id and by identity cluster.
-- uses: deal_campaign_ids, impression_events, identity_clusters
WITH households AS (
    SELECT audience_id AS viewer, min(cluster_id) AS household
    FROM identity_map JOIN identity_clusters ON tv_id = lower(device_id)
    WHERE ad_id NOT IN ('', '00000000-0000-0000-0000-000000000000')
    GROUP BY audience_id
)
SELECT deal_id, count(event_id) AS impressions, count(DISTINCT viewer) AS id_reach,
       count(household) AS matched_impressions,
       count(DISTINCT viewer) FILTER (household IS NOT NULL) AS matched_ids,
       count(DISTINCT household) AS household_reach,
       matched_impressions / nullif(household_reach, 0) AS household_frequency
FROM deal_campaign_ids
LEFT JOIN impression_events USING (campaign_id)
LEFT JOIN households USING (viewer)
GROUP BY deal_id
