WITH students AS (
    FROM enrollment
    WHERE regexp_full_match(term_desc, '[0-9]{4} Fall') AND student_id IS NOT NULL
      AND primary_major IS NOT NULL AND degree_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY primary_major, degree_level, term_desc, student_id
                               ORDER BY row_id DESC) = 1
)
SELECT primary_major, degree_level, term_desc, count(*) AS headcount,
       count(*) FILTER (gender = 'F') / headcount AS female,
       count(*) FILTER (race = 'Non-Resident Alien') / headcount AS international,
       count(*) FILTER (race IN ('Hispanic', 'Black or African American',
                                 'American Indian or Alaska Native',
                                 'Native Hawaiian or Other Pacific Islander')) / headcount AS minority,
       count(*) FILTER (s.first_generation = 'Y') / headcount AS first_generation,
       count(*) FILTER (entry_status = 'Transfer') / headcount AS transfer,
       count(*) FILTER (s.low_income = 'Y') / headcount AS low_income
FROM students s
GROUP BY primary_major, degree_level, term_desc
