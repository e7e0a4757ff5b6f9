-- The ids that used the advertised app in the report window.
-- uses: qualified_sessions
SELECT DISTINCT audience_id
FROM qualified_sessions
WHERE product_name = 'VideoApp' AND audience_id IS NOT NULL
