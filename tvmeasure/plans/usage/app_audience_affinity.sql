-- For products with users in common, how many they share against chance.
-- uses: long_sessions
WITH users AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS users
    FROM (SELECT DISTINCT product_name, audience_id FROM long_sessions)
    WHERE audience_id IS NOT NULL
)
SELECT a.product_name AS product_a, b.product_name AS product_b,
       a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
       count(*) * (SELECT count(DISTINCT audience_id) FROM users) / (a.users * b.users) AS affinity
FROM users a JOIN users b USING (audience_id)
WHERE a.product_name < b.product_name
GROUP BY 1, 2, 3, 4
