SELECT row_id, student_id, completion_term, degree_level, major,
       CASE WHEN student_id IS NOT NULL AND major IS NOT NULL
             AND row_id = min(row_id) OVER (PARTITION BY student_id, completion_term, degree_level, major)
             AND row_id > min(row_id) FILTER (major IS NOT NULL)
                          OVER (PARTITION BY student_id, completion_term, degree_level)
            THEN 'Additional major' END AS status
FROM completions
