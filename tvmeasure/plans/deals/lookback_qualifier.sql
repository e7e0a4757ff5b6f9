-- Each deal's sellers, and the label and start of its universe.
-- uses: deal_campaign_ids
WITH sellers AS (
    SELECT DISTINCT deal_id, seller_id
    FROM deal_campaign_ids JOIN ad_delivery USING (campaign_id)
    WHERE event_kind = 1 AND device_country = 'US'
      AND partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
), judged AS (
    SELECT deal_id,
           coalesce(string_agg('"' || seller_id || '"', ',' ORDER BY seller_id), '') AS seller_list,
           bool_or(seller_id IN ('86', '88', '1', '256027', '237147', 'escg8-6k2bc', 'amgyk-mxvjr'))
               AS listed
    FROM resolve_deals LEFT JOIN sellers USING (deal_id)
    GROUP BY deal_id
)
SELECT deal_id, seller_list,
       if(listed, 'Superset', 'Superset +30 days') AS qualifier,
       if(listed, TIMESTAMP '2024-01-01 10:30', TIMESTAMP '2023-12-02') AS effective_start
FROM judged
