SELECT row_id, student_id
FROM applications a
WHERE NOT EXISTS (FROM enrollment e WHERE e.student_id IS NOT DISTINCT FROM a.student_id)
