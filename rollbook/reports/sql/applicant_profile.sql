WITH results AS (
    SELECT * EXCLUDE (row_id, subject_interest), min(row_id) AS first_row,
           coalesce(list(subject_interest ORDER BY row_id)
                    FILTER (subject_interest IS NOT NULL), []) AS interests
    FROM applications
    WHERE career = 'UGRD' AND test_id IN ('SAT I', 'ACT', '-')
      AND test_component IN ('COMP', 'READ', 'ENGL', 'MATH', '-')
    GROUP BY ALL
), scores AS (
    SELECT student_id, test_id || ' ' || test_component AS test, try_cast(score AS DOUBLE) AS points
    FROM results
    WHERE regexp_full_match(score, ' *[+-]?[0-9]+(\.[0-9]+)? *')
), means AS (
    SELECT student_id,
           avg(points) FILTER (test = 'SAT I COMP') AS sat_comp,
           avg(points) FILTER (test = 'SAT I READ') AS sat_read,
           avg(points) FILTER (test = 'SAT I MATH') AS sat_math,
           avg(points) FILTER (test = 'ACT COMP') AS act_comp,
           avg(points) FILTER (test = 'ACT READ') AS act_read,
           avg(points) FILTER (test = 'ACT ENGL') AS act_engl,
           avg(points) FILTER (test = 'ACT MATH') AS act_math
    FROM scores
    GROUP BY student_id
), chosen AS (
    SELECT first_row AS row_id, student_id, reporting_year, high_school, class_rank, waitlist_flag,
           honors_scholar_flag, interests
    FROM results
    QUALIFY row_number() OVER (
        PARTITION BY student_id, reporting_year, career, degree_level, gender, race, country,
                     residency, first_generation, low_income, visa_status, high_school, offer_flag,
                     enrollment_flag, aid_offered, interests
        ORDER BY class_rank NULLS LAST, waitlist_flag NULLS LAST, first_row) = 1
)
FROM chosen LEFT JOIN means USING (student_id)
