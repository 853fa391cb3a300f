WITH students AS (
    SELECT last(study_year ORDER BY row_id) FILTER (term_desc = '2024 Fall') AS earlier,
           last(study_year ORDER BY row_id) FILTER (term_desc = '2025 Fall') AS later
    FROM enrollment
    WHERE student_id IS NOT NULL
    GROUP BY student_id
), years AS (
    SELECT unnest(['First-Year', 'Second-Year', 'Third-Year', 'Fourth-Year', 'Fifth-Year',
                   'Graduate']) AS label
)
SELECT f.label AS "2024 Fall", t.label AS "2025 Fall",
       (SELECT count(*) FROM students WHERE earlier = f.label AND later = t.label) AS n
FROM years f, years t
