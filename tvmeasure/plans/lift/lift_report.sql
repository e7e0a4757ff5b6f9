-- Each deal's frequency, conversion rates and lift.
-- uses: lift_counts
SELECT deal_id, impressions, reach,
       impressions / nullif(reach, 0) AS frequency,
       exposed_converters,
       exposed_converters / nullif(reach, 0) AS exposed_conversion_rate,
       universe - reach AS unexposed_audience,
       converters - exposed_converters AS unexposed_converters,
       unexposed_converters / nullif(unexposed_audience, 0) AS unexposed_conversion_rate,
       exposed_conversion_rate / nullif(unexposed_conversion_rate, 0) - 1 AS lift
FROM lift_counts
