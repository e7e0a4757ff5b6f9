-- Per country and id, when it was first and last seen and on how many dates.
-- uses: known_sightings
SELECT country, audience_id, min(partition_ts) AS first_seen, max(partition_ts) AS last_seen,
       count(DISTINCT partition_ts::DATE) AS days_seen
FROM known_sightings
GROUP BY ALL
