-- Per device key, each attribute from the latest report that gives it.
SELECT device_key,
       first(partition_country
             ORDER BY partition_ts DESC, event_ts DESC NULLS LAST, partition_country DESC)
           AS country,
       first(model_year ORDER BY partition_ts DESC, event_ts DESC NULLS LAST, model_year DESC)
           FILTER (model_year IS NOT NULL) AS model_year,
       first(screen_inches ORDER BY partition_ts DESC, event_ts DESC NULLS LAST, screen_inches DESC)
           FILTER (screen_inches IS NOT NULL) AS screen_inches,
       first(firmware ORDER BY partition_ts DESC, event_ts DESC NULLS LAST, firmware DESC)
           FILTER (firmware IS NOT NULL) AS firmware,
       min(partition_ts) AS first_seen,
       max(partition_ts) AS last_seen,
       count(*) AS reports
FROM (SELECT DISTINCT * FROM hardware_event WHERE device_key IS NOT NULL)
GROUP BY device_key
