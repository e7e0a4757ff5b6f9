-- The lift of each campaign, flight and creative against the deal's unexposed ids.
-- uses: lift_report
WITH objects AS (
    SELECT deal_id, audience_id, converted,
           unnest(['campaign', 'flight', 'creative']) AS report_level,
           unnest([campaign_id, flight_id, creative_id]) AS object_id
    FROM deal_impressions JOIN deal_members USING (deal_id, audience_id)
), lines AS (
    SELECT deal_id, report_level, object_id, count(*) AS impressions,
           count(DISTINCT audience_id) AS reach,
           count(DISTINCT audience_id) FILTER (converted) AS exposed_converters,
           exposed_converters / reach AS exposed_conversion_rate
    FROM objects
    WHERE object_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT lines.*, lines.exposed_conversion_rate / nullif(unexposed_conversion_rate, 0) - 1 AS lift
FROM lines JOIN lift_report USING (deal_id)
