SELECT 'application' AS event, row_id, student_id, reporting_year, offer_flag FROM applications
UNION ALL BY NAME
SELECT 'degree' AS event, row_id, student_id, reporting_year, major FROM completions
