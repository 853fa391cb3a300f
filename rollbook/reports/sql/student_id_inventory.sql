WITH ids(student_id, source) AS (
    SELECT student_id, 'enrollment' FROM enrollment
    UNION ALL SELECT student_id, 'applications' FROM applications
    UNION ALL SELECT student_id, 'completions' FROM completions
    UNION ALL SELECT student_id, 'aid_records' FROM aid_records
    UNION ALL SELECT student_id, 'rosters' FROM rosters
)
SELECT student_id, count(*) FILTER (source = 'enrollment') AS n_enrollment,
       count(*) FILTER (source = 'applications') AS n_applications,
       count(*) FILTER (source = 'completions') AS n_completions,
       count(*) FILTER (source = 'aid_records') AS n_aid_records,
       count(*) FILTER (source = 'rosters') AS n_rosters,
       n_enrollment = 0 AND n_applications = 0 AS orphan
FROM ids
WHERE student_id IS NOT NULL
GROUP BY student_id
