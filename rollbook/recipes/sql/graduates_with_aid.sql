SELECT row_id, student_id, EXISTS (FROM aid_records a WHERE a.student_id = c.student_id) AS had_aid
FROM completions c
