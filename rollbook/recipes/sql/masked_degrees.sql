SELECT degree_level, major,
       CASE WHEN student_id IS NOT NULL
            THEN 'Graduate ' || dense_rank() OVER (ORDER BY student_id NULLS LAST) END AS name_masked
FROM completions
