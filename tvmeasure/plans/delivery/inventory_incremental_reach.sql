-- Per deal, the viewers reached on owned inventory only, outside it only, and on both.
-- uses: deal_campaign_ids, impression_events
WITH viewers AS (
    SELECT deal_id,
           bool_or((exchange_id = 6 OR seller_id = '86') IS TRUE) AS owned,
           bool_or((exchange_id = 6 OR seller_id = '86') IS NOT TRUE) AS outside
    FROM deal_campaign_ids JOIN impression_events USING (campaign_id)
    WHERE viewer IS NOT NULL
    GROUP BY deal_id, viewer
)
SELECT deal_id,
       count(*) FILTER (owned AND NOT outside) AS owned_only,
       count(*) FILTER (outside AND NOT owned) AS outside_only,
       count(*) FILTER (owned AND outside) AS both_kinds,
       outside_only / nullif(count(owned), 0) AS incremental_share
FROM (SELECT DISTINCT deal_id FROM deal_campaign_ids) LEFT JOIN viewers USING (deal_id)
GROUP BY deal_id
