WITH degrees AS (
    SELECT student_id, degree_level, major,
           min(try_cast(left(completion_term, 4) AS INT) * 3
               + list_position(['Spring', 'Summer', 'Fall'], substr(completion_term, 6))) AS finished
    FROM completions
    WHERE regexp_full_match(completion_term, '[0-9]{4} (Spring|Summer|Fall)') AND major IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT student_id, degree_level,
           min(try_cast(left(term_desc, 4) AS INT) * 3
               + list_position(['Spring', 'Summer', 'Fall'], substr(term_desc, 6))) AS started
    FROM enrollment
    WHERE regexp_full_match(term_desc, '[0-9]{4} (Spring|Summer|Fall)')
    GROUP BY ALL
)
SELECT degree_level, major, count(*) AS n_degrees, avg((finished - started + 1) / 3) AS mean_years,
       median((finished - started + 1) / 3) AS median_years
FROM degrees JOIN starts USING (student_id, degree_level)
WHERE finished >= started
GROUP BY ALL
