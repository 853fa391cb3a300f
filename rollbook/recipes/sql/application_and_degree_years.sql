SELECT student_id, min(applied) AS year_applied, min(graduated) AS year_graduated
FROM (SELECT student_id, reporting_year AS applied FROM applications
      UNION ALL BY NAME
      SELECT student_id, reporting_year AS graduated FROM completions)
GROUP BY student_id
