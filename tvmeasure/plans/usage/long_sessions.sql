-- The sessions of over 60 seconds of all times and countries, by product and audience id.
-- uses: canonical_identity
SELECT product_name, audience_id, start_ts AS use_time,
       date_diff('minute', date_trunc('minute', start_ts), date_trunc('minute', end_ts))
           AS session_minutes,
       partition_ts, (country = 'US' OR partition_country = 'US') AS in_country,
       device_key, app_id, end_ts
FROM app_session JOIN app_catalog USING (app_id) LEFT JOIN canonical_identity USING (device_key)
WHERE date_diff('second', date_trunc('second', start_ts), date_trunc('second', end_ts)) > 60
  AND product_name IS NOT NULL
