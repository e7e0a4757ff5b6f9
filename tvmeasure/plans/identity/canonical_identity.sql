-- One link per advertising id: the one with the greatest device id.
SELECT device_id, device_key, ad_id, audience_id
FROM identity_map
QUALIFY row_number() OVER (
    PARTITION BY ad_id
    ORDER BY device_id DESC NULLS FIRST, device_key DESC NULLS FIRST, audience_id DESC NULLS FIRST
) = 1
