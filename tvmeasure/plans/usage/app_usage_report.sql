-- The advertised app's sessions on the TVs of the legacy universe.
-- uses: qualified_sessions, universe_legacy
SELECT audience_id, use_time, session_minutes
FROM qualified_sessions JOIN universe_legacy USING (audience_id)
WHERE product_name = 'VideoApp'
