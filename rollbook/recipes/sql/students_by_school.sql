SELECT school, term_desc, count(DISTINCT student_id) AS headcount FROM enrollment GROUP BY ALL
