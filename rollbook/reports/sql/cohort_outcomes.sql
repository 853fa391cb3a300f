WITH entries AS (
    SELECT student_id, term_desc, entry_status, low_income,
           try_cast(left(term_desc, 4) AS INT) AS cohort_year
    FROM enrollment
    WHERE student_id IS NOT NULL AND degree_level = 'BACH'
      AND regexp_full_match(term_desc, '[0-9]{4} (Spring|Summer|Fall)')
    QUALIFY row_number() OVER (
        PARTITION BY student_id
        ORDER BY cohort_year, list_position(['Spring', 'Summer', 'Fall'], substr(term_desc, 6)),
                 row_id) = 1
), degrees AS (
    SELECT student_id, try_cast(left(completion_term, 4) AS INT)
                       + (completion_term LIKE '%Fall')::INT AS before_fall_of
    FROM completions
    WHERE degree_level = 'BACH'
      AND regexp_full_match(completion_term, '[0-9]{4} (Spring|Summer|Fall)')
), students AS (
    SELECT cohort_year, low_income,
           EXISTS (FROM enrollment n
                   WHERE n.student_id = e.student_id
                     AND n.term_desc = printf('%04d Fall', cohort_year + 1)) AS came_back,
           (SELECT min(before_fall_of) FROM degrees d WHERE d.student_id = e.student_id)
               - cohort_year AS took
    FROM entries e
    WHERE term_desc LIKE '%Fall' AND entry_status = 'New'
)
SELECT cohort_year, low_income, count(*) AS n_students, count(*) FILTER (came_back) AS retained,
       count(*) FILTER (took <= 4) AS graduated_4, count(*) FILTER (took <= 6) AS graduated_6
FROM students
GROUP BY ALL
