-- Each product's use on measurable TVs and its rank within its genre.
-- uses: qualified_sessions, window_universe
WITH totals AS (
    SELECT product_name, genre, count(*) AS sessions, count(DISTINCT audience_id) AS app_users,
           sum(session_minutes)::BIGINT AS total_minutes
    FROM qualified_sessions
    JOIN window_universe USING (audience_id)
    JOIN (SELECT product_name, min(genre) AS genre FROM app_catalog GROUP BY 1) USING (product_name)
    GROUP BY ALL
)
SELECT *, total_minutes / app_users AS minutes_per_user,
       app_users / (SELECT count(*) FROM window_universe) AS universe_share,
       (rank() OVER (PARTITION BY genre ORDER BY total_minutes DESC))::INT AS genre_rank
FROM totals
