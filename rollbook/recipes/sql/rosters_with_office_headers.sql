SELECT * RENAME (student_id AS "Student ID", email AS "Email Address") FROM rosters
