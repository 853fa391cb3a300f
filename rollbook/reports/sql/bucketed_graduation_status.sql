SELECT r.row_id AS roster_row_id, c.row_id AS completion_row_id, r.student_id, completion_term,
       degree_level_code,
       if(degree_level_code = 1 AND completion_term IN ('2023 Fall', '2024 Spring'),
          'Yes', 'No') AS graduated
FROM rosters r LEFT JOIN completions c ON r.student_id = c.student_id
WHERE list_name = 'study_panel'
