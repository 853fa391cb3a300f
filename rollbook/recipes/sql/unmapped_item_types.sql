SELECT item_type, count(*) AS n_rows
FROM aid_records a
WHERE NOT EXISTS (FROM item_maps m WHERE m.item_type IS NOT DISTINCT FROM a.item_type)
GROUP BY item_type
