-- Per device and date, the time during which at least one session was open.
-- uses: daily_session_pieces
WITH changes AS (
    SELECT device_key, day, moment, sum(change) AS change
    FROM (
        SELECT *, unnest([begins, ends]) AS moment, unnest([1, -1]) AS change
        FROM daily_session_pieces
    )
    GROUP BY ALL
), levels AS (
    SELECT *, sum(change) OVER timeline AS open_sessions, lead(moment) OVER timeline AS next_moment
    FROM changes
    WINDOW timeline AS (PARTITION BY device_key, day ORDER BY moment)
)
SELECT device_key, day AS watch_date,
       sum(epoch_us(next_moment) - epoch_us(moment)) / 1e6 AS watched_seconds,
       count(*) FILTER (open_sessions = change) AS stretches
FROM levels
WHERE open_sessions > 0
GROUP BY ALL
