SELECT item_type, description, keyword_2, include_tuition,
       count(*) FILTER (origin = 'existing') AS n_old, count(*) FILTER (origin = 'incoming') AS n_new,
       CASE WHEN n_new = 0 THEN 'gone' WHEN n_old = 0 THEN 'new' ELSE 'persisting' END AS status
FROM item_maps
WHERE origin IN ('existing', 'incoming')
GROUP BY item_type, description, keyword_2, include_tuition
