SELECT term_desc, if(career = 'UGRD', 'UGRD', 'GRAD') AS career, count(DISTINCT student_id) AS headcount
FROM enrollment
WHERE student_id IS NOT NULL AND term_desc IS NOT NULL AND withdraw_cancel IN ('---', 'Withdrew')
  AND audit_only_flag = 'N'
GROUP BY 1, 2
