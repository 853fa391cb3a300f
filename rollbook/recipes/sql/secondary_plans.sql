WITH chosen AS (
    SELECT row_id,
           list_filter([['mj2', mj2_desc, mj2_cip], ['min', min_desc, min_cip], ['crt', crt_desc, crt_cip]],
                       lambda fields: regexp_matches(fields[2], '[^\s\v\x85\p{Z}]'))[1] AS fields
    FROM enrollment
)
SELECT row_id, fields[1] AS kind, fields[2] AS plan, fields[3] AS cip_code FROM chosen
