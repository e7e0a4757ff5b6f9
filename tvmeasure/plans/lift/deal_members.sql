-- Every id of every deal's universe, with its exposure, conversion and earlier app use.
-- uses: deal_impressions, app_converters
WITH exposure AS (
    SELECT deal_id, audience_id, count(*) AS times FROM deal_impressions GROUP BY ALL
), earlier AS (
    SELECT audience_id, count(DISTINCT (product_name, use_time, session_minutes)) AS sessions,
           bool_or(product_name = 'VideoApp') AS used_app
    FROM long_sessions
    WHERE in_country AND partition_ts >= '2023-12-02' AND partition_ts < '2024-01-01 10:30'
    GROUP BY audience_id
)
SELECT deal_id, audience_id, coalesce(times, 0) AS frequency, times IS NOT NULL AS exposed,
       audience_id IN (SELECT audience_id FROM app_converters) AS converted,
       coalesce(sessions, 0) AS earlier_sessions, coalesce(used_app, false) AS prior_user
FROM lookback_qualifier
JOIN universe_current USING (qualifier)
LEFT JOIN exposure USING (deal_id, audience_id)
LEFT JOIN earlier USING (audience_id)
WHERE audience_id IS NOT NULL
