WITH terms AS (
    SELECT student_id, term_desc, degree_level, primary_major,
           try_cast(left(term_desc, 4) AS INT) * 3
               + list_position(['Spring', 'Summer', 'Fall'], substr(term_desc, 6)) AS term
    FROM enrollment
    WHERE student_id IS NOT NULL AND regexp_full_match(term_desc, '[0-9]{4} (Spring|Summer|Fall)')
    QUALIFY row_number() OVER (PARTITION BY student_id, term_desc ORDER BY row_id DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY term)
              - row_number() OVER (PARTITION BY student_id, degree_level, primary_major
                                   ORDER BY term) AS run
    FROM terms
), periods AS (
    SELECT student_id, degree_level, primary_major, arg_min(term_desc, term) AS first_term,
           arg_max(term_desc, term) AS last_term, count(*)::INT AS n_terms, min(term) AS began
    FROM runs
    GROUP BY student_id, degree_level, primary_major, run
)
SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY began)::INT AS period_no,
       degree_level, primary_major, first_term, last_term, n_terms,
       began = max(began) OVER (PARTITION BY student_id) AS is_current
FROM periods
