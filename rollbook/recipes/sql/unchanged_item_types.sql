SELECT item_type, sum(least(a, b))::BIGINT AS matched, sum(greatest(a - b, 0))::BIGINT AS a_only,
       sum(greatest(b - a, 0))::BIGINT AS b_only, bool_and(a = b) AS is_equal
FROM (SELECT item_type, count(*) FILTER (origin = 'existing') AS a,
             count(*) FILTER (origin = 'incoming') AS b
      FROM item_maps
      WHERE origin IN ('existing', 'incoming')
      GROUP BY item_type, description, keyword_2, include_tuition)
GROUP BY item_type
