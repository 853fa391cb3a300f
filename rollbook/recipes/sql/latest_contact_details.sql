SELECT student_id, row_id, primary_name, email
FROM enrollment
QUALIFY row_id = max(row_id) OVER (PARTITION BY student_id)
