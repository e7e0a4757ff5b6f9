-- The five counts behind each deal's lift.
-- uses: deal_members
SELECT deal_id,
       count(audience_id) AS universe,
       count(*) FILTER (converted) AS converters,
       coalesce(sum(frequency), 0)::BIGINT AS impressions,
       count(*) FILTER (exposed) AS reach,
       count(*) FILTER (exposed AND converted) AS exposed_converters
FROM resolve_deals LEFT JOIN deal_members USING (deal_id)
GROUP BY deal_id
