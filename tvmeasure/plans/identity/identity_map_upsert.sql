-- The canonical link of each advertising id, with the batches that inserted and last changed it.
WITH links AS (
    SELECT *, CASE WHEN linked_at < '2023-12-01' THEN 1
                   WHEN linked_at < '2024-01-01' THEN 2 ELSE 3 END AS batch
    FROM identity_map
    WHERE ad_id IS NOT NULL
), states AS (
    SELECT after_batch, ad_id, [device_id, device_key, audience_id] AS link
    FROM links JOIN (VALUES (1), (2), (3)) AS applied(after_batch) ON batch <= after_batch
    QUALIFY row_number() OVER (
        PARTITION BY after_batch, ad_id
        ORDER BY device_id DESC NULLS FIRST, device_key DESC NULLS FIRST,
                 audience_id DESC NULLS FIRST
    ) = 1
), steps AS (
    SELECT *, lag(link) OVER (PARTITION BY ad_id ORDER BY after_batch) AS link_before FROM states
)
SELECT ad_id,
       arg_max(link, after_batch)[1] AS device_id,
       arg_max(link, after_batch)[2] AS device_key,
       arg_max(link, after_batch)[3] AS audience_id,
       min(after_batch) AS inserted_batch,
       max(after_batch) FILTER (link_before IS NOT NULL AND link IS DISTINCT FROM link_before)
           AS updated_batch
FROM steps
GROUP BY ad_id
