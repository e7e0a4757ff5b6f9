-- The ids of all three sources under the legacy rule.
-- uses: source_audiences
SELECT DISTINCT audience_id FROM source_audiences WHERE rule = 'legacy'
