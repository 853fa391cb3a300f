SELECT student_id, term_desc, degree_level, row_id, withdraw_cancel, expected_grad_term, changed_at
FROM enrollment
WHERE student_id IS NOT NULL AND term_desc IS NOT NULL AND degree_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id, term_desc, degree_level
                           ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
