-- The opportunity rows that hold a deal number.
SELECT TRY_CAST(digits AS BIGINT) AS deal_id, *
FROM (SELECT trim(replace(deal_ref, 'VAO-', ''), ' ') AS digits, * FROM opportunity)
WHERE regexp_full_match(digits, '[0-9]{1,18}')
