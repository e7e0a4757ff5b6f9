-- The ids seen since the start of each qualifier that some deal has.
-- uses: lookback_qualifier, source_sightings
SELECT DISTINCT qualifier, effective_start, audience_id
FROM (SELECT DISTINCT qualifier, effective_start FROM lookback_qualifier)
JOIN source_sightings ON partition_ts >= effective_start
WHERE country = 'US' AND partition_ts <= '2024-01-31 12:30'
