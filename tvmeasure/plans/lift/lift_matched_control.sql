-- Each deal's lift within the strata that hold both exposed and unexposed ids.
-- uses: deal_members
WITH strata AS (
    SELECT deal_id, count(*) FILTER (exposed) AS ids,
           count(*) FILTER (exposed AND converted) AS hits,
           avg(converted::INT) FILTER (NOT exposed) AS control_rate
    FROM deal_members
    GROUP BY deal_id, prior_user,
             CASE WHEN earlier_sessions = 0 THEN '0' WHEN earlier_sessions <= 2 THEN '1-2'
                  WHEN earlier_sessions <= 9 THEN '3-9' ELSE '10+' END
    HAVING count(DISTINCT exposed) = 2
)
SELECT deal_id,
       coalesce(sum(ids), 0)::BIGINT AS matched_exposed,
       coalesce(sum(hits), 0)::BIGINT AS matched_converters,
       coalesce(sum(ids * control_rate), 0) AS expected_converters,
       matched_converters / nullif(expected_converters, 0) - 1 AS lift
FROM resolve_deals LEFT JOIN strata USING (deal_id)
GROUP BY deal_id
