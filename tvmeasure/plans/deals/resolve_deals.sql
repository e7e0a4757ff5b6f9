-- The newest version of each deal.
-- uses: deal_versions
SELECT deal_id, crm_campaign_id, sales_order_id, sales_order_name
FROM deal_versions
QUALIFY row_number() OVER (
    PARTITION BY deal_id
    ORDER BY modified_at DESC NULLS FIRST, crm_campaign_id DESC NULLS FIRST,
             sales_order_id DESC NULLS FIRST, sales_order_name DESC NULLS FIRST
) = 1
