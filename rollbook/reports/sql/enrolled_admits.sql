WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(expected_grad_term, '[0-9]{4} (Spring|Summer|Fall)')
                   THEN left(expected_grad_term, 4)::INT * 3
                        + list_position(['Spring', 'Summer', 'Fall'], substr(expected_grad_term, 6))
              END AS expected
    FROM enrollment
    WHERE term_desc = '2025 Fall'
), students AS (
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY expected DESC NULLS LAST, row_id) = 1
), admissions AS (
    SELECT DISTINCT student_id, reporting_year, high_school, offer_flag
    FROM applications
    WHERE career = 'UGRD'
)
SELECT primary_name, email, school, primary_major, expected_grad_term, reporting_year, high_school,
       offer_flag
FROM students JOIN admissions USING (student_id)
