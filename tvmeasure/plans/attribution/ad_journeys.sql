-- Each measurable id's sellers in order, up to its first conversion.
-- uses: qualified_sessions, window_universe
SELECT audience_id, list(seller_id ORDER BY event_ts, event_id) AS sellers,
       converted_at IS NOT NULL AS converted
FROM window_universe
LEFT JOIN (
    SELECT audience_id, min(use_time) AS converted_at
    FROM qualified_sessions
    WHERE product_name = 'VideoApp'
    GROUP BY audience_id
) USING (audience_id)
JOIN impression_events ON viewer = audience_id
WHERE seller_id IS NOT NULL AND (converted_at IS NULL OR event_ts <= converted_at)
GROUP BY audience_id, converted_at
