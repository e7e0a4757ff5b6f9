-- The universe and its converters at each number of lookback days that adds any id.
-- uses: known_sightings, app_converters
WITH ids AS (
    SELECT CASE WHEN max(partition_ts) < '2024-01-01 10:30'
                THEN DATE '2024-01-01' - max(partition_ts)::DATE END::INT AS lookback_days,
           audience_id IN (SELECT audience_id FROM app_converters) AS converted
    FROM known_sightings
    WHERE country = 'US' AND partition_ts BETWEEN '2023-12-02' AND '2024-01-31 12:30'
    GROUP BY audience_id
), days AS (
    SELECT lookback_days, count(*) AS added, count(*) FILTER (converted) AS added_converters
    FROM ids
    GROUP BY lookback_days
)
SELECT *, (sum(added) OVER so_far)::BIGINT AS universe,
       (sum(added_converters) OVER so_far)::BIGINT AS converters,
       converters / universe AS conversion_rate
FROM days
WINDOW so_far AS (ORDER BY lookback_days NULLS FIRST)
