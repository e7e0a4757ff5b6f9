-- Per product and date, the most devices covering the start of any session.
-- uses: daily_session_pieces
WITH pieces AS (
    SELECT * FROM daily_session_pieces JOIN app_catalog USING (app_id)
)
SELECT product_name, day AS use_date, count(DISTINCT device_key) AS peak_devices, peak_at
FROM (SELECT DISTINCT product_name, day, begins AS peak_at FROM pieces)
JOIN pieces USING (product_name, day)
WHERE begins <= peak_at AND peak_at < ends
GROUP BY product_name, day, peak_at
QUALIFY row_number() OVER (PARTITION BY product_name, day ORDER BY peak_devices DESC, peak_at) = 1
