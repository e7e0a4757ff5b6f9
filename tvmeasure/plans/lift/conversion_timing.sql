-- Per deal, its exposed converters by when they used the app relative to their first ad.
-- uses: exposed_audience_export, qualified_sessions
WITH converters AS (
    SELECT deal_id, bool_or(use_time < first_exposure) AS used_before,
           bool_or(use_time >= first_exposure) AS used_after,
           min(epoch_us(use_time) - epoch_us(first_exposure)) // 1000000 AS wait_seconds
    FROM exposed_audience_export JOIN qualified_sessions USING (audience_id)
    WHERE product_name = 'VideoApp'
    GROUP BY deal_id, audience_id
)
SELECT deal_id, count(*) AS exposed_converters,
       count(*) FILTER (NOT used_after) AS only_before,
       count(*) FILTER (used_before AND used_after) AS before_and_after,
       count(*) FILTER (NOT used_before) AS only_after,
       avg(wait_seconds) FILTER (NOT used_before) / 3600 AS mean_hours_to_convert
FROM converters
GROUP BY deal_id
