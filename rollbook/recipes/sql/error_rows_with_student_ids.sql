SELECT e.row_id, state_id, first(student_id ORDER BY rosters.row_id) AS student_id
FROM (SELECT row_id, list_filter(cells, lambda c: c.header = 'SOCSEC1')[1].content AS state_id
      FROM error_rows) e
LEFT JOIN rosters ON detail = state_id AND list_name = 'crosswalk'
GROUP BY ALL
