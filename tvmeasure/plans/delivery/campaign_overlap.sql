-- The reach and shared reach of any two campaigns of a deal.
-- uses: deal_campaign_ids, impression_events
WITH audiences AS (
    SELECT deal_id, campaign_id, list_distinct(list(viewer)) AS viewers
    FROM deal_campaign_ids LEFT JOIN impression_events USING (campaign_id)
    GROUP BY ALL
)
SELECT deal_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
       len(a.viewers) AS reach_a, len(b.viewers) AS reach_b,
       len(list_intersect(a.viewers, b.viewers)) AS shared_reach,
       shared_reach / nullif(reach_a + reach_b - shared_reach, 0) AS jaccard
FROM audiences a JOIN audiences b USING (deal_id)
WHERE a.campaign_id < b.campaign_id
