-- Each line item's delivery before 2024-01-17 against its goal and its schedule.
-- uses: deal_campaign_ids, impression_events
WITH lines AS (
    SELECT DISTINCT deal_id, line_item_id, campaign_id
    FROM deal_campaign_ids
    JOIN resolve_deals USING (deal_id)
    JOIN deal_campaigns USING (deal_id, campaign_id, sales_order_id)
    WHERE line_item_id IS NOT NULL
), goals AS (
    SELECT * FROM line_item_goal
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY revision DESC) = 1
), counted AS (
    SELECT deal_id, line_item_id, booked_impressions, start_date, end_date,
           count(event_id) FILTER (
               partition_ts < '2024-01-17'
               AND (event_ts::DATE BETWEEN start_date AND end_date) IS NOT FALSE
           ) AS delivered
    FROM lines LEFT JOIN goals USING (line_item_id) LEFT JOIN impression_events USING (campaign_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN booked_impressions > 0 THEN delivered / booked_impressions END AS delivered_share,
       CASE WHEN end_date >= start_date
            THEN least(greatest((DATE '2024-01-17' - start_date) / (end_date - start_date + 1), 0), 1)
       END AS elapsed_share,
       delivered_share / nullif(elapsed_share, 0) AS pace,
       delivered / nullif(elapsed_share, 0) AS projected_impressions
FROM counted
