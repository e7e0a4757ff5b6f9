-- Each measurable user of each product as new, returning or lapsed.
-- uses: long_sessions, window_universe
SELECT product_name, audience_id,
       CASE WHEN min(partition_ts) >= '2024-01-01 10:30' THEN 'new'
            WHEN max(partition_ts) < '2024-01-01 10:30' THEN 'lapsed'
            ELSE 'returning' END AS segment,
       max(use_time) AS last_use
FROM long_sessions JOIN window_universe USING (audience_id)
WHERE in_country AND partition_ts <= '2024-01-31 12:30'
GROUP BY product_name, audience_id
