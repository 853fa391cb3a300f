SELECT student_id, last(study_year ORDER BY row_id) FILTER (term_desc = '2024 Fall') AS "2024 Fall",
       last(study_year ORDER BY row_id) FILTER (term_desc = '2025 Fall') AS "2025 Fall"
FROM enrollment
WHERE student_id IS NOT NULL
GROUP BY student_id
HAVING "2024 Fall" IS NOT NULL AND "2025 Fall" IS NOT NULL
