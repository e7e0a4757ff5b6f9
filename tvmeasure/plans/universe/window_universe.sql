-- The non-null ids that are measurable in the report window.
-- uses: known_sightings
SELECT DISTINCT audience_id
FROM known_sightings
WHERE country = 'US' AND partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
