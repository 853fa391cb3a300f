WITH students AS (
    SELECT last(study_year ORDER BY row_id) FILTER (term_desc = '2024 Fall') AS earlier,
           last(study_year ORDER BY row_id) FILTER (term_desc = '2025 Fall') AS later
    FROM enrollment
    WHERE student_id IS NOT NULL
    GROUP BY student_id
    HAVING earlier IS NOT NULL AND later IS NOT NULL
), counts AS (
    SELECT *, (SELECT count(*) FROM students WHERE earlier = label) AS n_before,
           (SELECT count(*) FROM students WHERE later = label) AS n_after
    FROM (VALUES ('First-Year', 0), ('Second-Year', 1), ('Third-Year', 2), ('Fourth-Year', 3),
                 ('Fifth-Year', 4), ('Graduate', 5)) years(label, "rank")
)
SELECT *, n_after - n_before AS difference FROM counts
