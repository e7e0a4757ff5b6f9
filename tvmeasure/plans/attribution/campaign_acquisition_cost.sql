-- Each campaign's new users of the app, what they went on to watch, and what each cost.
-- uses: audience_segment_export, last_touch_attribution, qualified_sessions, deal_spend
WITH acquired AS (
    SELECT audience_id, first(campaign_id ORDER BY use_time) AS campaign_id
    FROM audience_segment_export JOIN last_touch_attribution USING (audience_id)
    WHERE product_name = 'VideoApp' AND segment = 'new'
    GROUP BY audience_id
), users AS (
    SELECT campaign_id, audience_id, count(DISTINCT use_time::DATE) AS dates,
           sum(session_minutes) AS minutes
    FROM acquired JOIN qualified_sessions USING (audience_id)
    WHERE product_name = 'VideoApp'
    GROUP BY ALL
), billed AS (
    SELECT campaign_id, count(*) AS billed
    FROM impression_events
    WHERE device_country = 'US' AND partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
    GROUP BY campaign_id
), priced AS (
    SELECT deal_id, campaign_id, count(audience_id) AS new_users,
           count(*) FILTER (dates > 1) AS repeat_users,
           coalesce(sum(minutes), 0)::BIGINT AS total_minutes,
           CASE upper(rate_type)
               WHEN 'CPM' THEN net_unit_cost::DECIMAL(38, 4) * coalesce(billed, 0) * 0.001
               WHEN 'FLAT' THEN net_unit_cost
           END::DECIMAL(38, 7) AS spend
    FROM deal_spend LEFT JOIN billed USING (campaign_id) LEFT JOIN users USING (campaign_id)
    GROUP BY deal_id, campaign_id, rate_type, net_unit_cost, billed
)
SELECT *, spend::DOUBLE / nullif(new_users, 0) AS cost_per_new_user,
       spend::DOUBLE / nullif(repeat_users, 0) AS cost_per_repeat_user
FROM priced
