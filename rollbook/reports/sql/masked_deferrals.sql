WITH starts AS (
    SELECT student_id,
           first(term_desc ORDER BY left(term_desc, 4),
                 list_position(['Spring', 'Summer', 'Fall'], substr(term_desc, 6))) AS start_term
    FROM enrollment
    WHERE regexp_full_match(term_desc, '[0-9]{4} (Spring|Summer|Fall)')
    GROUP BY student_id
)
SELECT CASE WHEN student_id IS NOT NULL
            THEN 'Student ' || dense_rank() OVER (ORDER BY student_id NULLS LAST) END AS name_masked,
       detail AS deferred_term, start_term
FROM rosters LEFT JOIN starts USING (student_id)
WHERE list_name = 'grad_deferrals'
