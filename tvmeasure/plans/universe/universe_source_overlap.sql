-- Per country, the ids seen by each combination of sources.
-- uses: known_sightings
WITH flags AS (
    SELECT country,
           bool_or(source = 'hardware') AS in_hardware,
           bool_or(source = 'delivery') AS in_delivery,
           bool_or(source = 'app_open') AS in_app_open
    FROM known_sightings
    WHERE partition_ts BETWEEN '2024-01-01 10:30' AND '2024-01-31 12:30'
    GROUP BY country, audience_id
)
SELECT *, count(*) AS audience, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM flags
GROUP BY country, in_hardware, in_delivery, in_app_open
