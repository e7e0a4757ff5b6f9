-- Each TV with the smallest and the number of the TVs that it can reach through shared ids.
WITH RECURSIVE links AS (
    SELECT DISTINCT lower(device_id) AS tv, ad_id FROM identity_map WHERE device_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.tv, b.tv AS other
    FROM links a JOIN links b USING (ad_id)
    WHERE ad_id NOT IN ('', '00000000-0000-0000-0000-000000000000')
), reachable(tv, other) AS (
    SELECT tv, tv FROM links
    UNION
    SELECT r.tv, n.other FROM reachable r JOIN neighbours n ON n.tv = r.other
)
SELECT tv AS tv_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY tv
