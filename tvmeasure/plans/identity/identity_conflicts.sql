-- Shared advertising ids, TVs with several ids, and TVs with a single spelling.
WITH links AS (
    SELECT lower(device_id) AS tv, device_id, ad_id
    FROM identity_map
    WHERE device_id IS NOT NULL AND ad_id IS NOT NULL
)
SELECT 'shared_ad_id' AS conflict, ad_id AS subject_id, count(DISTINCT tv) AS links
FROM links GROUP BY ad_id HAVING count(DISTINCT tv) > 1
UNION ALL
SELECT 'several_ad_ids', tv, count(DISTINCT ad_id)
FROM links GROUP BY tv HAVING count(DISTINCT ad_id) > 1
UNION ALL
SELECT 'single_spelling', tv, 1
FROM links GROUP BY tv HAVING count(DISTINCT device_id) = 1
