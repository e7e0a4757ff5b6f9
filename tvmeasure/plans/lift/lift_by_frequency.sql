-- The lift of each frequency band against the deal's unexposed ids.
-- uses: lift_report
WITH bands AS (
    SELECT deal_id,
           CASE WHEN frequency <= 2 THEN frequency::VARCHAR WHEN frequency <= 5 THEN '3-5'
                WHEN frequency <= 10 THEN '6-10' ELSE '11+' END AS frequency_band,
           count(*) AS reach, count(*) FILTER (converted) AS exposed_converters,
           exposed_converters / reach AS exposed_conversion_rate
    FROM deal_members
    WHERE exposed
    GROUP BY 1, 2
)
SELECT bands.*, bands.exposed_conversion_rate / nullif(unexposed_conversion_rate, 0) - 1 AS lift
FROM bands JOIN lift_report USING (deal_id)
