-- The served ads that count, once per event, with the TV that was served.
SELECT DISTINCT *, audience_ids[1] AS viewer
FROM ad_delivery
WHERE event_kind = 1 AND dropped IS NOT TRUE
