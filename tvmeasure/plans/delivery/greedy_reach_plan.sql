-- Ten sellers in turn, each adding the most viewers to those chosen before it.
-- uses: impression_events
WITH RECURSIVE viewers AS (
    SELECT list(DISTINCT seller_id) AS sellers
    FROM impression_events
    WHERE viewer IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY viewer
), offers AS (
    SELECT unnest(sellers) AS seller, sellers FROM viewers
), picks(pick_no, seller_id, own_reach, added_reach, total_reach, chosen) AS (
    SELECT 0, '', 0::BIGINT, 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL (
        SELECT pick_no + 1, seller, own, added, total_reach + added, list_append(chosen, seller)
        FROM (
            SELECT pick_no, total_reach, chosen, seller, count(*) AS own,
                   count(*) FILTER (NOT list_has_any(sellers, chosen)) AS added
            FROM picks, offers
            WHERE pick_no < 10
            GROUP BY ALL
        )
        WHERE added > 0
        QUALIFY row_number() OVER (ORDER BY added DESC, seller) = 1
    )
)
SELECT * EXCLUDE (chosen) FROM picks WHERE pick_no > 0
