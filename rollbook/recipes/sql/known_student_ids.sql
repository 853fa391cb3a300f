FROM (SELECT student_id FROM applications
      UNION SELECT student_id FROM enrollment
      UNION SELECT student_id FROM completions)
WHERE student_id IS NOT NULL
