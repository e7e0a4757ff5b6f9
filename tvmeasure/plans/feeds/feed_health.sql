-- Each feed's rows per calendar day against the median of the seven days before.
WITH events AS (
    SELECT 'ad_delivery' AS feed, partition_ts, event_ts FROM ad_delivery
    UNION ALL SELECT 'hardware_event', partition_ts, event_ts FROM hardware_event
    UNION ALL SELECT 'app_open', partition_ts, event_ts FROM app_open
    UNION ALL SELECT 'app_session', partition_ts, end_ts FROM app_session
), calendar AS (
    SELECT feed,
           unnest(generate_series(min(partition_ts)::DATE, max(partition_ts)::DATE, INTERVAL 1 DAY))
               ::DATE AS load_date
    FROM events
    GROUP BY feed
), days AS (
    SELECT calendar.*, count(partition_ts) AS feed_rows,
           count(*) FILTER (partition_ts > event_ts + INTERVAL 24 HOUR) AS late_rows
    FROM calendar LEFT JOIN events ON events.feed = calendar.feed AND partition_ts::DATE = load_date
    GROUP BY ALL
)
SELECT *,
       CASE WHEN count(*) OVER week_before = 7 THEN median(feed_rows) OVER week_before END::BIGINT
           AS baseline,
       CASE WHEN feed_rows = 0 THEN 'missing' WHEN feed_rows < baseline / 2 THEN 'low'
            WHEN feed_rows > baseline * 1.5 THEN 'high' ELSE 'ok' END AS status
FROM days
WINDOW week_before AS (
    PARTITION BY feed ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
