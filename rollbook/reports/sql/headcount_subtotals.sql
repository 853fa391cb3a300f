WITH students AS (
    FROM enrollment
    WHERE student_id IS NOT NULL AND term_desc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, term_desc ORDER BY row_id DESC) = 1
)
SELECT term_desc, grouping(career, gender, race)::INT AS totalled, career, gender, race,
       count(*) AS headcount,
       count(*) FILTER (study_load = 'Full-Time')
           + count(*) FILTER (study_load = 'Part-Time') / 3 AS fte
FROM students
GROUP BY term_desc, CUBE (career, gender, race)
