SELECT c.row_id, count(DISTINCT e.student_id) AS n_students, n_students < 5 AS at_risk
FROM completions c LEFT JOIN enrollment e
    ON (c.major IS NULL OR c.major = e.primary_major)
    AND (c.degree_level IS NULL OR c.degree_level = e.degree_level)
    AND (c.gender IS NULL OR c.gender = e.gender)
    AND (c.race IS NULL OR c.race = e.race)
    AND (c.residency IS NULL OR c.residency = e.residency)
GROUP BY c.row_id
