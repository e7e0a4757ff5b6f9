-- Every uploaded record with its typed fields and its first fault, null if it is good.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw
    FROM placement_upload
    WHERE line_no <> 1 AND line_text <> ''
), unquoted AS (
    SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM split
)
SELECT upload_id, line_no, uploaded_at,
       TRY_CAST(f[1] AS BIGINT) AS deal_id, f[2] AS line_item_name,
       TRY_CAST(f[3] AS TIMESTAMP) AS campaign_start, TRY_CAST(f[4] AS TIMESTAMP) AS campaign_end,
       f[5] AS campaign_name, TRY_CAST(f[6] AS BIGINT) AS campaign_id,
       f[7] AS flight_name, TRY_CAST(f[8] AS BIGINT) AS flight_id,
       f[9] AS creative_name, TRY_CAST(f[10] AS BIGINT) AS creative_id,
       CASE WHEN len(raw) <> 10 OR array_to_string(raw, ',') <> line_text THEN 'bad_shape'
            WHEN list_bool_or([
                NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL
                FOR x IN [f[1], f[6], f[8], f[10]] IF x IS NOT NULL
            ]) THEN 'bad_id'
            WHEN list_bool_or([
                NOT regexp_full_match(x, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    OR x LIKE '0000%' OR TRY_CAST(x AS TIMESTAMP) IS NULL
                FOR x IN [f[3], f[4]] IF x IS NOT NULL
            ]) THEN 'bad_time'
            WHEN greatest(length(f[2]), length(f[5]), length(f[7]), length(f[9])) > 556
                THEN 'too_long'
       END AS fault
FROM unquoted
