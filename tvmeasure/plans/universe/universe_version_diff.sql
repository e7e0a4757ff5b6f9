-- For both starts, the ids and converters that both rules or only one of them hold.
-- uses: known_sightings, universe_legacy, app_converters
WITH starts(qualifier, since) AS (
    VALUES ('Superset', TIMESTAMP '2024-01-01 10:30'), ('Superset +30 days', TIMESTAMP '2023-12-02')
), current_ids AS (
    SELECT DISTINCT qualifier, audience_id, true AS in_current
    FROM starts JOIN known_sightings ON partition_ts >= since
    WHERE country = 'US' AND partition_ts <= '2024-01-31 12:30'
), legacy_ids AS (
    SELECT qualifier, audience_id, true AS in_legacy
    FROM starts, universe_legacy
    WHERE audience_id IS NOT NULL
), ids AS (
    SELECT qualifier, audience_id,
           CASE WHEN in_current AND in_legacy THEN 'both'
                WHEN in_legacy THEN 'legacy_only' ELSE 'current_only' END AS membership,
           audience_id IN (SELECT audience_id FROM app_converters) AS converted
    FROM current_ids FULL JOIN legacy_ids USING (qualifier, audience_id)
), lines AS (
    SELECT qualifier, unnest(['both', 'legacy_only', 'current_only']) AS membership FROM starts
)
SELECT qualifier, membership, count(audience_id) AS audience,
       count(*) FILTER (converted) AS converters
FROM lines LEFT JOIN ids USING (qualifier, membership)
GROUP BY ALL
