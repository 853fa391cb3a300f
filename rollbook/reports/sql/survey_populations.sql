WITH ranks(degree_level, place) AS (
    VALUES ('DOCT', 1), ('MAST', 2), ('EDS', 3), ('CERT', 4), ('SP', 5), ('COS', 6)
)
SELECT 'enrollment' AS dataset, row_id, student_id, degree_level, gender, race, country
FROM enrollment LEFT JOIN ranks USING (degree_level)
WHERE career = 'GRAD' AND student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY place NULLS LAST, row_id) = 1
UNION ALL
SELECT 'degrees', row_id, student_id, degree_level, gender, race, country
FROM completions
WHERE career = 'GRAD' AND student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id, degree_level ORDER BY row_id) = 1
UNION ALL
SELECT 'admissions', row_id, student_id, degree_level, gender, race, country
FROM applications LEFT JOIN ranks USING (degree_level)
WHERE career = 'GRAD' AND student_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id
    ORDER BY CASE enrollment_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 2 ELSE 3 END, place NULLS LAST,
             CASE offer_flag WHEN 1 THEN 1 WHEN 0 THEN 2 ELSE 3 END, row_id) = 1
