-- Each campaign's parts of the conversions that it touched.
-- uses: conversion_touches
WITH parts AS (
    SELECT *, pow(0.5, (epoch_us(use_time) - epoch_us(event_ts)) / 3600e6 / 48) AS weight,
           row_number() OVER (conversion ORDER BY event_ts, event_id) = 1 AS is_first,
           1 / count(*) OVER conversion AS linear_part,
           weight / sum(weight) OVER conversion AS decay_part
    FROM conversion_touches
    WHERE event_id IS NOT NULL
    WINDOW conversion AS (PARTITION BY audience_id, use_time)
)
SELECT campaign_id, count(DISTINCT (audience_id, use_time)) AS assisted_conversions,
       count(*) FILTER (is_first) AS first_touch_credit,
       sum(linear_part) AS linear_credit, sum(decay_part) AS decay_credit
FROM parts
GROUP BY campaign_id
