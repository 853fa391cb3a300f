SELECT item_type,
       max(row_id) FILTER (origin = 'existing') AS row_id_existing,
       max(keyword_2) FILTER (origin = 'existing') AS keyword_2_existing,
       place AS "position",
       max(row_id) FILTER (origin = 'incoming') AS row_id_incoming,
       max(keyword_2) FILTER (origin = 'incoming') AS keyword_2_incoming
FROM (SELECT *, row_number() OVER (PARTITION BY origin, item_type ORDER BY row_id) AS place
      FROM item_maps WHERE origin IN ('existing', 'incoming'))
GROUP BY item_type, place
