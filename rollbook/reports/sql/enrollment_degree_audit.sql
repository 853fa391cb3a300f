WITH terms AS (
    SELECT label, try_cast(left(label, 4) AS INT) * 3
                  + list_position(['Spring', 'Summer', 'Fall'], substr(label, 6)) AS term
    FROM (SELECT term_desc AS label FROM enrollment UNION SELECT completion_term FROM completions)
    WHERE regexp_full_match(label, '[0-9]{4} (Spring|Summer|Fall)')
)
SELECT student_id, degree_level, e.row_id AS enrollment_row_id, term_desc,
       c.row_id AS completion_row_id, completion_term,
       CASE WHEN c.row_id IS NULL THEN 'no degree'
            WHEN e.row_id IS NULL THEN 'never enrolled'
            WHEN enrolled.term > finished.term THEN 'enrolled after the degree'
            WHEN enrolled.term <= finished.term THEN 'in order'
            ELSE 'undated' END AS finding
FROM enrollment e FULL JOIN completions c USING (student_id, degree_level)
LEFT JOIN terms enrolled ON enrolled.label = term_desc
LEFT JOIN terms finished ON finished.label = completion_term
