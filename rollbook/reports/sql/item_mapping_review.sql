WITH trimmed AS (
    SELECT row_id, origin, item_type,
           regexp_replace(COLUMNS(['description', 'keyword_2', 'include_tuition']),
                          '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM item_maps
    WHERE origin = 'existing' OR origin = 'incoming' AND include_tuition IS DISTINCT FROM '???'
), kept AS (
    FROM trimmed
    QUALIFY row_number() OVER (PARTITION BY item_type, description, keyword_2, include_tuition
                               ORDER BY origin, row_id) = 1
)
SELECT row_id, item_type, description, keyword_2, include_tuition,
       CASE WHEN row_number() OVER (PARTITION BY item_type, description, keyword_2
                                    ORDER BY coalesce(include_tuition, '') <> '', origin, row_id) > 1
                THEN 'Updated Include: Tuition & Fees (previously blank)'
            WHEN row_number() OVER (PARTITION BY item_type, description, include_tuition
                                    ORDER BY origin, row_id) > 1
                THEN 'Expanded - Keyword 2'
            WHEN origin = 'existing' THEN 'Existing Item Type'
            ELSE 'New Item Type' END AS status
FROM kept
