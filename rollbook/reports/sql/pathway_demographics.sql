WITH students AS (
    SELECT email, primary_major, gender, race, study_year, first_generation, residency, school
    FROM enrollment
    WHERE term_desc = '2025 Fall'
      AND email IN (SELECT email FROM rosters WHERE list_name = 'participants')
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id DESC) = 1
), pairs AS (
    SELECT primary_major, detail AS pathway
    FROM students s LEFT JOIN rosters r ON r.email = s.email AND list_name = 'pathways'
), complete AS (
    FROM pairs WHERE primary_major IS NOT NULL AND pathway IS NOT NULL
)
SELECT section, label, NULL::VARCHAR AS pathway, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY section) AS portion
FROM students UNPIVOT (label FOR section IN (gender, race, study_year, first_generation, residency,
                                             school))
GROUP BY section, label
UNION ALL
SELECT 'major', primary_major, NULL, count(*),
       round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100
FROM students
GROUP BY primary_major
UNION ALL
SELECT 'pathway', pathway, NULL, count(*),
       round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100
FROM pairs
GROUP BY pathway
UNION ALL
SELECT 'major_pathway', m.primary_major, p.pathway,
       (SELECT count(*) FROM complete c
        WHERE c.primary_major = m.primary_major AND c.pathway = p.pathway), NULL
FROM (SELECT DISTINCT primary_major FROM complete) m, (SELECT DISTINCT pathway FROM complete) p
