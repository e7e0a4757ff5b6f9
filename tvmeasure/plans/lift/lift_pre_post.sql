-- Both groups' use of the app before and during the window.
-- uses: deal_members
SELECT deal_id,
       avg(prior_user::INT) FILTER (exposed) AS exposed_before,
       avg(converted::INT) FILTER (exposed) AS exposed_during,
       avg(prior_user::INT) FILTER (NOT exposed) AS unexposed_before,
       avg(converted::INT) FILTER (NOT exposed) AS unexposed_during,
       (exposed_during - exposed_before) - (unexposed_during - unexposed_before) AS net_change
FROM resolve_deals LEFT JOIN deal_members USING (deal_id)
GROUP BY deal_id
