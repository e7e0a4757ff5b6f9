-- Per country and week, the ids that are new, retained, returned and lost.
-- uses: known_sightings
WITH seen AS (
    SELECT DISTINCT country, audience_id, date_trunc('week', partition_ts)::DATE AS week_start
    FROM known_sightings
), ids AS (
    SELECT country, list(week_start) AS weeks FROM seen GROUP BY country, audience_id
), states AS (
    SELECT country, week_start,
           list_contains(weeks, week_start) AS this_week,
           list_contains(weeks, week_start - 7) AS last_week,
           list_min(weeks) < week_start AS ever_before
    FROM (SELECT DISTINCT country, week_start FROM seen) JOIN ids USING (country)
)
SELECT country, week_start,
       count(*) FILTER (this_week) AS active,
       count(*) FILTER (this_week AND NOT ever_before) AS new_ids,
       count(*) FILTER (this_week AND last_week) AS retained,
       count(*) FILTER (this_week AND ever_before AND NOT last_week) AS returned,
       count(*) FILTER (last_week AND NOT this_week) AS lost
FROM states
GROUP BY ALL
