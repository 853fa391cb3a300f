SELECT row_id, trim(origin) AS origin, item_type,
       regexp_replace(COLUMNS(['description', 'keyword_2', 'include_tuition']),
                      '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
FROM item_maps
