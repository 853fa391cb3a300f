SELECT student_id, c.row_id, major, first(high_school ORDER BY a.row_id) AS high_school
FROM completions c JOIN applications a USING (student_id)
GROUP BY ALL
