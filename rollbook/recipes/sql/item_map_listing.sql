SELECT row_id, item_type, row_number() OVER (ORDER BY item_type NULLS LAST, row_id DESC) AS line_no
FROM item_maps
