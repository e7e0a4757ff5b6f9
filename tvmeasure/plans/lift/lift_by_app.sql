-- Each deal's lift on every product that an exposed id used.
-- uses: lift_report
WITH users AS (
    SELECT deal_id, product_name,
           count(*) FILTER (exposed) AS exposed_converters,
           count(*) FILTER (NOT exposed) AS unexposed_converters
    FROM deal_members
    JOIN (SELECT DISTINCT product_name, audience_id FROM qualified_sessions) USING (audience_id)
    GROUP BY ALL
)
SELECT users.*,
       (users.exposed_converters / reach)
           / (nullif(users.unexposed_converters, 0) / unexposed_audience) - 1 AS lift
FROM users JOIN lift_report USING (deal_id)
WHERE users.exposed_converters > 0
