SELECT row_number() OVER (
           ORDER BY major IS DISTINCT FROM 'Ecology', major NULLS LAST,
                    CASE WHEN regexp_full_match(completion_term, '[0-9]{4} (Spring|Summer|Fall)')
                         THEN left(completion_term, 4)::INT * 3 + list_position(
                             ['Spring', 'Summer', 'Fall'], substr(completion_term, 6))
                    END DESC NULLS LAST,
                    student_id NULLS LAST, row_id) AS line_no,
       row_id, major, completion_term, student_id
FROM completions
