-- Per country and date, the distinct ids of the last 1, 7 and 30 days.
-- uses: known_sightings
WITH seen AS (
    SELECT DISTINCT country, audience_id, partition_ts::DATE AS seen_on FROM known_sightings
)
SELECT country, seen_date,
       count(DISTINCT audience_id) FILTER (seen_on = seen_date) AS audience_1d,
       count(DISTINCT audience_id) FILTER (seen_on >= seen_date - 6) AS audience_7d,
       count(DISTINCT audience_id) AS audience_30d
FROM (SELECT DISTINCT country, seen_on AS seen_date FROM seen) JOIN seen USING (country)
WHERE seen_on BETWEEN seen_date - 29 AND seen_date
GROUP BY country, seen_date
