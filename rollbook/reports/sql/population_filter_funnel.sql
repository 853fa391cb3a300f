WITH tested AS (
    SELECT reporting_year, student_id, unnest([0, 1, 2, 3, 4]) AS stage_no, career, test_id,
           test_component, score
    FROM applications
), staged AS (
    SELECT *, (stage_no < 1 OR career = 'UGRD')
          AND (stage_no < 2 OR test_id IN ('SAT I', 'ACT', '-'))
          AND (stage_no < 3 OR test_component IN ('COMP', 'READ', 'ENGL', 'MATH', '-'))
          AND (stage_no < 4 OR score IS DISTINCT FROM '-') AS kept
    FROM tested
), counts AS (
    SELECT reporting_year, stage_no, count(*) FILTER (kept) AS n_rows,
           count(DISTINCT student_id) FILTER (kept) AS n_students
    FROM staged
    GROUP BY ALL
)
SELECT *, coalesce(lag(n_students) OVER (PARTITION BY reporting_year ORDER BY stage_no)
                   - n_students, 0) AS students_lost
FROM counts
