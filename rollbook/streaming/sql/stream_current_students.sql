SELECT student_id, row_id, term_desc, degree_level, primary_major, expected_grad_term, changed_at,
       count(*) OVER (PARTITION BY student_id) AS n_rows
FROM enrollment
WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id
                           ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
