-- The periods for which each distinct version of a deal was in force.
-- uses: deal_versions
WITH preferred AS (
    SELECT *, (crm_campaign_id, sales_order_id, sales_order_name) AS content
    FROM deal_versions
    WHERE modified_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deal_id, modified_at
        ORDER BY crm_campaign_id DESC NULLS FIRST, sales_order_id DESC NULLS FIRST,
                 sales_order_name DESC NULLS FIRST
    ) = 1
), changes AS (
    SELECT * FROM preferred
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY deal_id ORDER BY modified_at)
)
SELECT deal_id, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY deal_id ORDER BY modified_at) AS valid_to,
       valid_to IS NULL AS is_current,
       crm_campaign_id, sales_order_id, sales_order_name
FROM changes
