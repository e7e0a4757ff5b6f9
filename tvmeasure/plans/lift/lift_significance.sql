-- Each deal's lift with its 95% interval.
-- uses: lift_counts
WITH cells AS (
    SELECT deal_id, exposed_converters AS a, reach AS n, converters - a AS c, universe - n AS m
    FROM lift_counts
), ratios AS (
    SELECT deal_id, CASE WHEN n > 0 AND c > 0 THEN (a / n) / (c / m) END AS ratio,
           CASE WHEN a > 0 AND c > 0 THEN sqrt(1 / a - 1 / n + 1 / c - 1 / m) END AS error
    FROM cells
)
SELECT deal_id, ratio - 1 AS lift,
       ratio * exp(-1.96 * error) - 1 AS lift_low, ratio * exp(1.96 * error) - 1 AS lift_high,
       CASE WHEN lift_low > 0 THEN 'positive' WHEN lift_high < 0 THEN 'negative'
            WHEN error IS NULL THEN 'too_few' ELSE 'unclear' END AS verdict
FROM ratios
