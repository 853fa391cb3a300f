SELECT * EXCLUDE (student_id) FROM completions
