-- Each conversion with its number of touches and the latest of them.
-- uses: conversion_touches
SELECT audience_id, use_time, count(event_id) OVER (PARTITION BY audience_id, use_time) AS touches,
       event_id, campaign_id, creative_id,
       (epoch_us(use_time) - epoch_us(event_ts)) // 1000000 AS lag_seconds
FROM conversion_touches
QUALIFY row_number() OVER (
    PARTITION BY audience_id, use_time ORDER BY event_ts DESC, event_id DESC
) = 1
