WITH deferrals AS (
    SELECT student_id, row_id AS deferral_row_id, left(file_name, -5) AS defer_year,
           person_name AS listed_name
    FROM rosters
    WHERE list_name = 'deferrals' AND student_id IS NOT NULL AND file_name LIKE '%.xlsx'
), starts AS (
    SELECT student_id, term_desc AS start_term, primary_name AS enrolled_name
    FROM enrollment
    WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY row_id) = 1
)
SELECT *, try_cast(regexp_extract(start_term, '^[0-9]{4}') AS INT)
          - try_cast(regexp_extract(defer_year, '^[0-9]{4}') AS INT) AS defer_time
FROM deferrals FULL JOIN starts USING (student_id)
