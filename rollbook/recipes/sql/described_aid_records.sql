SELECT *, (SELECT first(description ORDER BY row_id) FROM item_maps m
           WHERE m.item_type = a.item_type) AS description
FROM aid_records a
