SELECT class_title, count(*) FILTER (term_desc = '2024 Fall') AS n_old,
       count(*) FILTER (term_desc = '2025 Fall') AS n_new,
       CASE WHEN n_new = 0 THEN 'dropped' WHEN n_old = 0 THEN 'added' ELSE 'continued' END AS status
FROM class_sections
WHERE term_desc IN ('2024 Fall', '2025 Fall')
GROUP BY class_title
