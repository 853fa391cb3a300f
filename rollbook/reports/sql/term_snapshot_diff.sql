SELECT student_id, career, degree_level, primary_major, study_load,
       count(*) FILTER (term_desc = '2024 Fall') AS n_old,
       count(*) FILTER (term_desc = '2025 Fall') AS n_new,
       CASE WHEN n_new = 0 THEN 'gone' WHEN n_old = 0 THEN 'new' ELSE 'persisting' END AS status
FROM enrollment
WHERE term_desc IN ('2024 Fall', '2025 Fall')
GROUP BY student_id, career, degree_level, primary_major, study_load
