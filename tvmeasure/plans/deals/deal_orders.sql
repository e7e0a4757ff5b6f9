-- The first and the last version of each deal's order.
-- uses: resolve_deals
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY sales_order_id
               ORDER BY modified_at NULLS LAST, sales_order_name NULLS LAST,
                        order_start_date NULLS LAST, order_end_date NULLS LAST, time_zone NULLS LAST
           ) AS place,
           count(*) OVER (PARTITION BY sales_order_id) AS versions
    FROM sales_order
), ends AS (
    SELECT 'earliest' AS version, * FROM ranked WHERE place = 1
    UNION ALL
    SELECT 'latest', * FROM ranked WHERE place = versions
)
SELECT deal_id, version, sales_order_id, ends.sales_order_name, order_start_date, order_end_date,
       time_zone
FROM resolve_deals JOIN ends USING (sales_order_id)
