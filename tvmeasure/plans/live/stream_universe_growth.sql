-- Per country and date, the ids first seen then, by the source that saw them.
-- uses: known_sightings
WITH entries AS (
    SELECT * FROM known_sightings
    QUALIFY row_number() OVER (
        PARTITION BY country, audience_id
        ORDER BY partition_ts, list_position(['hardware', 'delivery', 'app_open'], source)
    ) = 1
)
SELECT country, partition_ts::DATE AS entry_date, count(*) AS new_ids,
       count(*) FILTER (source = 'hardware') AS by_hardware,
       count(*) FILTER (source = 'delivery') AS by_delivery,
       count(*) FILTER (source = 'app_open') AS by_app_open
FROM entries
GROUP BY ALL
