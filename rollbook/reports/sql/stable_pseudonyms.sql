WITH students AS (
    SELECT student_id, min(if(loaded_at < TIMESTAMP '2024-01-01', 1, 2)) AS batch_no
    FROM enrollment
    WHERE student_id IS NOT NULL
    GROUP BY student_id
)
SELECT *, 'Student ' || row_number() OVER (ORDER BY batch_no, student_id) AS name_masked
FROM students
