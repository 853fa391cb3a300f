WITH originals AS (
    SELECT * EXCLUDE (row_id, loaded_at), min(row_id) AS first_row FROM enrollment GROUP BY ALL
)
SELECT row_id, student_id, term_desc, count(*) OVER (PARTITION BY student_id, term_desc) AS group_size,
       row_number() OVER (PARTITION BY student_id, term_desc ORDER BY row_id) AS copy_no,
       row_id NOT IN (SELECT first_row FROM originals) AS exact_copy
FROM enrollment
QUALIFY group_size > 1
