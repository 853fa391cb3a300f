SELECT student_id, row_id, term_desc, school
FROM enrollment
QUALIFY row_number() OVER (
    PARTITION BY student_id
    ORDER BY CASE WHEN regexp_full_match(term_desc, '[0-9]{4} (Spring|Summer|Fall)')
                  THEN left(term_desc, 4)::INT * 3
                       + list_position(['Spring', 'Summer', 'Fall'], substr(term_desc, 6))
             END DESC NULLS LAST, row_id) = 1
