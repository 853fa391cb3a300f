WITH RECURSIVE uses AS (
    SELECT DISTINCT student_id, nullif(lower(trim(email, ' ')), '') AS address
    FROM enrollment
    WHERE student_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.student_id AS here, b.student_id AS there FROM uses a JOIN uses b USING (address)
), reached(student_id, other) AS (
    SELECT student_id, student_id FROM uses
    UNION
    SELECT student_id, there FROM reached JOIN links ON here = other
)
SELECT student_id, min(other) AS person_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY student_id
