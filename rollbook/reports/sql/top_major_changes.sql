WITH students AS (
    SELECT list(primary_major ORDER BY left(term_desc, 4),
                list_position(['Spring', 'Summer', 'Fall'], substr(term_desc, 6)), row_id) AS majors
    FROM enrollment
    WHERE career = 'UGRD' AND student_id IS NOT NULL AND primary_major IS NOT NULL
      AND regexp_full_match(term_desc, '[0-9]{4} (Spring|Summer|Fall)')
    GROUP BY student_id
), moves AS (
    SELECT majors[1] AS from_major, majors[-1] AS to_major, count(*) AS n
    FROM students
    WHERE majors[1] <> majors[-1]
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n DESC, from_major, to_major)::INT AS rank_no, *
FROM moves
QUALIFY rank_no <= 20
