WITH students AS (
    SELECT last(study_year ORDER BY row_id) FILTER (term_desc = '2024 Fall') AS earlier,
           last(study_year ORDER BY row_id) FILTER (term_desc = '2025 Fall') AS later,
           ['First-Year', 'Second-Year', 'Third-Year', 'Fourth-Year', 'Fifth-Year', 'Graduate'] AS labels,
           list_position(labels, later) - list_position(labels, earlier) AS change
    FROM enrollment
    WHERE student_id IS NOT NULL
    GROUP BY student_id
    HAVING earlier IS NOT NULL AND later IS NOT NULL
), outcomes AS (
    SELECT unnest(['total', 'grew', 'shrank', 'no change']) AS outcome,
           unnest([count(*), count(*) FILTER (change > 0), count(*) FILTER (change < 0),
                   count(*) FILTER (change = 0)]) AS n,
           count(*) AS total
    FROM students
)
SELECT outcome, n, n / nullif(total, 0) AS portion FROM outcomes
