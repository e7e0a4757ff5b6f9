-- The distinct long sessions of the report's window and country.
-- uses: long_sessions
SELECT DISTINCT product_name, audience_id, use_time, session_minutes
FROM long_sessions
WHERE in_country AND partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
