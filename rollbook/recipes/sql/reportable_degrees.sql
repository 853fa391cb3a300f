SELECT row_id, student_id, cip_code, reporting_year
FROM completions
WHERE student_id IS NOT NULL AND cip_code IS NOT NULL AND reporting_year IS NOT NULL
